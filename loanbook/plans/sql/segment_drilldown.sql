-- needs: segmented_loans, matured_portfolio
SELECT a.segment_type AS first_type, a.segment_value AS first_value,
    b.segment_type AS second_type, b.segment_value AS second_value,
    count(*) AS loans, sum(a.funded_amnt) AS exposure,
    count(*) FILTER (a.bad) AS defaults, avg(a.bad::INT) AS default_rate,
    exposure / nullif(any_value(all_funded), 0) AS exposure_share,
    defaults / nullif(any_value(all_defaults), 0) AS default_contribution,
    default_rate / nullif(any_value(all_rate), 0) AS risk_multiple
FROM segmented_loans AS a JOIN segmented_loans AS b USING (source_pos), matured_portfolio
WHERE a.matured AND a.segment_type < b.segment_type
    AND a.segment_value IS NOT NULL AND b.segment_value IS NOT NULL
GROUP BY 1, 2, 3, 4
