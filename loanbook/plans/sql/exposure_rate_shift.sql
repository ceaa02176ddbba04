-- needs: executive_summary
SELECT resolved_exposure_default_rate AS baseline_rate,
    matured_exposure_default_rate AS comparison_rate,
    100 * (comparison_rate - baseline_rate) AS change_percentage_points,
    comparison_rate / nullif(baseline_rate, 0) - 1 AS relative_change
FROM executive_summary
