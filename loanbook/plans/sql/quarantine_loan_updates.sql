-- needs: updates
SELECT update_id, id AS loan_id,
    [reason FOR reason IN [
        if(funded_amnt > 0, NULL, 'bad_funded_amount'),
        if(issue_d IS NULL, 'bad_issue_date', NULL),
        if(term IS NULL, 'bad_term', NULL),
        if(id IS NULL, 'blank_id', NULL),
        if(cash_break, 'cash_break', NULL),
        if(out_prncp < 0, 'negative_balance', NULL),
        if(as_of_date > received_day, 'post_dated', NULL),
        if(bad OR repaid OR running, NULL, 'unknown_status')
    ] IF reason IS NOT NULL] AS reasons,
    deliveries
FROM updates WHERE len(reasons) > 0
