-- needs: loans
SELECT *,
    issue_year = first(issue_year) OVER (ORDER BY round(change_pp, 10) DESC NULLS LAST, issue_year)
        AND change_pp > 0 IS TRUE AS is_largest_deterioration
FROM (
    SELECT issue_year, count(*) AS loans, avg(bad::INT) AS default_rate,
        lag(issue_year) OVER years AS previous_year,
        100 * (default_rate - lag(default_rate) OVER years) AS change_pp,
        100 * (default_rate - first(default_rate) OVER years) AS vs_earliest_pp
    FROM loans WHERE matured GROUP BY issue_year HAVING count(*) >= 100
    WINDOW years AS (ORDER BY issue_year)
)
