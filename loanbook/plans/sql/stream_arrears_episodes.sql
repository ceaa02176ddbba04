-- needs: updates
WITH reports AS (
    SELECT id, as_of_date, loan_status, out_prncp,
        list_position(
            ['In Grace Period', 'Late (16-30 days)', 'Late (31-120 days)', 'Default'], loan_status
        ) AS stage
    FROM updates WHERE id IS NOT NULL AND (late OR loan_status = 'Default')
),
starts AS (
    SELECT DISTINCT id, as_of_date AS first_date FROM reports AS report
    WHERE NOT EXISTS (
        SELECT 1 FROM reports AS earlier
        WHERE earlier.id = report.id AND report.as_of_date - earlier.as_of_date BETWEEN 1 AND 45
    )
)
SELECT reports.id AS loan_id, first_date, max(as_of_date) AS last_date, count(*) AS updates,
    arg_max(loan_status, stage) AS worst_status, max(out_prncp) AS peak_balance
FROM reports ASOF JOIN starts ON starts.id = reports.id AND as_of_date >= first_date
GROUP BY ALL
