-- needs: loans
SELECT last_day(day) AS cutoff_date,
    count(*) FILTER (due <= day) AS matured_loans,
    count(*) FILTER (due <= day AND bad) AS matured_defaults,
    ifnull(sum(funded_amnt) FILTER (due <= day), 0) AS matured_exposure,
    matured_defaults / nullif(matured_loans, 0) AS default_rate,
    matured_loans / nullif(count(source_pos), 0) AS retention_rate,
    100 * (default_rate - avg(bad::INT)) AS change_pp
FROM generate_series(DATE '2010-01-01', DATE '2019-04-01', INTERVAL 1 MONTH) AS days(day)
LEFT JOIN loans ON resolved
GROUP BY day
