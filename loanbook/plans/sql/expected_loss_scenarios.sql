-- needs: scored_loans
SELECT scenario_key, scenario_name, pd_multiplier, issue_year, grade, loan_status,
    count(*) AS loans, sum(out_prncp) AS exposure_at_default, sum(el) AS expected_loss,
    sum(el) / sum(out_prncp) AS expected_loss_rate,
    weighted_avg(pd, out_prncp) AS exposure_weighted_pd,
    weighted_avg(lgd, out_prncp) AS exposure_weighted_lgd
FROM scored_loans GROUP BY ALL
