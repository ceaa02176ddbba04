-- needs: loans
SELECT metric, n::DOUBLE AS value
FROM (
    SELECT count(*) AS raw_rows,
        count(issue_d) AS valid_issue_date_rows,
        count(funded_amnt) AS valid_funded_amount_rows,
        count(*) FILTER (NOT cash_break) AS cash_flow_reconciled_rows,
        count(*) FILTER (bad OR repaid) AS resolved_eligible_rows,
        count(*) FILTER ((bad OR repaid) AND year(due) < 2019) AS fully_matured_eligible_rows,
        count(*) FILTER (owing) AS open_book_rows,
        count(*) FILTER (late) AS delinquent_rows
    FROM loans
) UNPIVOT (n FOR metric IN (COLUMNS(*)))
