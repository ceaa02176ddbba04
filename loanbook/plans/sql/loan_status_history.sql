-- needs: versions
SELECT id AS loan_id, as_of_date AS valid_from,
    lead(as_of_date) OVER (PARTITION BY id ORDER BY as_of_date) AS valid_to,
    valid_to IS NULL AS is_current, loan_status, grade, out_prncp AS opening_balance
FROM (
    SELECT *
    FROM (SELECT * FROM versions QUALIFY recency = min(recency) OVER (PARTITION BY id, as_of_date))
    WINDOW days AS (PARTITION BY id ORDER BY as_of_date)
    QUALIFY row_number() OVER days = 1
        OR loan_status IS DISTINCT FROM lag(loan_status) OVER days
        OR grade IS DISTINCT FROM lag(grade) OVER days
)
