-- needs: segmented_loans
WITH bins AS (
    SELECT later.issue_year, segment_type, segment_value,
        count(*) FILTER (loan.issue_year > 2013) AS now,
        count(*) FILTER (loan.issue_year <= 2013) AS before
    FROM (SELECT DISTINCT issue_year FROM loans WHERE issue_year > 2013) AS later
    JOIN segmented_loans AS loan ON loan.issue_year <= 2013 OR loan.issue_year = later.issue_year
    GROUP BY ALL
),
shares AS (
    SELECT *, greatest(now / sum(now) OVER whole, 0.0001) AS a,
        greatest(before / sum(before) OVER whole, 0.0001) AS b
    FROM bins WINDOW whole AS (PARTITION BY issue_year, segment_type)
    QUALIFY sum(before) OVER whole > 0
)
SELECT issue_year, segment_type, sum(now)::BIGINT AS loans, count(*) AS bins,
    sum((a - b) * (ln(a) - ln(b))) AS psi
FROM shares GROUP BY ALL
