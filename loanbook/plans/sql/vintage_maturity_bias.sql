-- needs: loans
SELECT issue_year, count(*) AS resolved_loans, count(*) FILTER (matured) AS matured_loans,
    matured_loans / resolved_loans AS retention_rate,
    avg(bad::INT) AS resolved_default_rate,
    avg(bad::INT) FILTER (matured) AS matured_default_rate,
    100 * (matured_default_rate - resolved_default_rate) AS change_pp,
    matured_default_rate / nullif(resolved_default_rate, 0) - 1 AS relative_change,
    matured_loans >= 100 AS comparable
FROM loans WHERE resolved GROUP BY issue_year
