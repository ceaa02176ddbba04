-- Every record of the extract as each alternative policy sees it.
-- needs: loans
SELECT policy_key, grade, out_prncp,
    list_contains(default_statuses, loan_status) IS TRUE AS is_bad,
    (is_bad OR list_contains(non_default_statuses, loan_status))
        AND issue_d IS NOT NULL AND funded_amnt IS NOT NULL AS is_resolved,
    is_resolved AND due <= snapshot_date AS is_matured,
    list_contains(open_statuses, loan_status) AND out_prncp > 0 AS is_open,
    if(list_contains(charged_off_statuses, loan_status), unpaid, 0) AS written_off,
    greatest(0, written_off - recovered) AS lost
FROM risk_policies LEFT JOIN loans ON true
