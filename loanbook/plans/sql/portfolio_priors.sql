-- needs: loans
SELECT count(*) AS reference_loans, count(*) FILTER (bad) AS defaults,
    ifnull(sum(shortfall), 0) AS gross_principal_shortfall, ifnull(sum(loss), 0) AS net_credit_loss,
    avg(bad::INT) AS overall_pd,
    if(sum(shortfall) > 0, sum(loss) / sum(shortfall), 0.6) AS overall_lgd
FROM loans WHERE matured AND grade IS NOT NULL
