-- needs: loans
SELECT count(*) AS raw_rows,
    count(*) FILTER (resolved) AS resolved_loans,
    count(*) FILTER (matured) AS matured_loans,
    resolved_loans / nullif(raw_rows, 0) AS resolved_share,
    matured_loans / nullif(raw_rows, 0) AS matured_share,
    matured_loans / nullif(resolved_loans, 0) AS retention_rate
FROM loans
