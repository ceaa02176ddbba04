-- needs: loan_moves
SELECT month_start, from_status, to_status, count(*) AS loans, sum(out_prncp) AS exposure,
    loans / sum(loans) OVER origin AS roll_rate,
    exposure / sum(exposure) OVER origin AS exposure_roll_rate
FROM loan_moves GROUP BY month_start, from_status, to_status
WINDOW origin AS (PARTITION BY month_start, from_status)
