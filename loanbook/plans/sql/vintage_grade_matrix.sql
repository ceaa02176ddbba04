-- needs: loans
SELECT ['cell', 'vintage', 'grade', 'total'][1 + grouping(issue_year, grade)] AS level,
    issue_year, grade, count(*) AS loans, count(*) FILTER (bad) AS defaults,
    sum(funded_amnt) AS exposure, avg(bad::INT) AS default_rate,
    sum(loss) / nullif(exposure, 0) AS net_credit_loss_rate,
    sum(funded_amnt * int_rate) / nullif(exposure, 0) AS weighted_interest_rate
FROM loans WHERE matured GROUP BY CUBE (issue_year, grade)
