-- needs: scored_loans
SELECT scenario_key, scenario_name, pd_multiplier,
    count(*) AS loans, sum(out_prncp) AS exposure_at_default, sum(el) AS expected_loss,
    sum(el) / sum(out_prncp) AS expected_loss_rate,
    weighted_avg(pd, out_prncp) AS exposure_weighted_pd,
    weighted_avg(lgd, out_prncp) AS exposure_weighted_lgd,
    sum(el - base_el) AS expected_loss_change,
    sum(el - base_el) / nullif(sum(base_el), 0) AS expected_loss_relative_change,
    100 * sum(el - base_el) / sum(out_prncp) AS expected_loss_rate_change_pp
FROM scored_loans
JOIN (SELECT source_pos, el AS base_el FROM scored_loans WHERE scenario_key = 'baseline')
    USING (source_pos)
GROUP BY ALL
