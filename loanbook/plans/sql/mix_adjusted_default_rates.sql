-- needs: segmented_loans, matured_portfolio
SELECT segment_type, segment_value, count(*) AS loans, count(*) FILTER (bad) AS defaults,
    sum(peer_rate) AS expected_defaults,
    defaults / nullif(expected_defaults, 0) AS observed_to_expected,
    observed_to_expected * any_value(all_rate) AS adjusted_default_rate
FROM segmented_loans
JOIN (
    SELECT source_pos, avg(bad::INT) OVER (PARTITION BY issue_year, grade) AS peer_rate
    FROM loans WHERE matured
) USING (source_pos), matured_portfolio
WHERE segment_type IN ('purpose', 'term', 'state', 'dti_band', 'income_band')
    AND segment_value IS NOT NULL
GROUP BY segment_type, segment_value
