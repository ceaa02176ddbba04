-- needs: loan_populations
SELECT population_scope, issue_year, count(*) AS loans, sum(funded_amnt) AS exposure,
    count(*) FILTER (bad) AS defaults, avg(bad::INT) AS default_rate,
    sum(funded_amnt) FILTER (bad) / nullif(sum(funded_amnt), 0) AS exposure_default_rate
FROM loan_populations JOIN loans USING (source_pos)
WHERE population_scope IN ('resolved', 'fully_matured')
GROUP BY ALL
