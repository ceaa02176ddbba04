-- Totals of all matured loans.
-- needs: loans
SELECT sum(funded_amnt) AS all_funded, sum(bad::INT) AS all_defaults, avg(bad::INT) AS all_rate
FROM loans WHERE matured
