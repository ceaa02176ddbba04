-- needs: segmented_loans, matured_portfolio
SELECT segment_type, segment_value, count(*) AS loans, sum(funded_amnt) AS exposure,
    count(*) FILTER (bad) AS defaults, avg(bad::INT) AS default_rate,
    exposure / nullif(any_value(all_funded), 0) AS exposure_share,
    defaults / nullif(any_value(all_defaults), 0) AS default_contribution,
    100 * (default_rate - any_value(all_rate)) AS vs_portfolio_pp,
    default_rate / nullif(any_value(all_rate), 0) AS risk_multiple
FROM segmented_loans, matured_portfolio
WHERE matured AND segment_value IS NOT NULL
GROUP BY segment_type, segment_value
