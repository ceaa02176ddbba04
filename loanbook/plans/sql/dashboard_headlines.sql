-- needs: reconciliation_checks, executive_summary, segment_performance, vintage_trend
SELECT matured_loans, matured_exposure, resolved_default_rate, matured_default_rate,
    outstanding_exposure, delinquent_exposure, base.expected_loss AS baseline_loss,
    worst.scenario_key AS harshest_scenario, worst.expected_loss AS harshest_loss,
    segment_type AS riskiest_segment_type, segment_value AS riskiest_segment_value,
    segment.default_rate AS riskiest_default_rate,
    issue_year AS worsening_vintage, change_pp AS worsening_pp,
    (SELECT bool_and(passed IS TRUE) FROM reconciliation_checks) AS reconciled
FROM executive_summary
JOIN open_book_summary ON true
LEFT JOIN expected_loss_summary AS base ON base.scenario_key = 'baseline'
LEFT JOIN (FROM expected_loss_summary ORDER BY pd_multiplier DESC, scenario_key LIMIT 1) AS worst
    ON true
LEFT JOIN (FROM segment_performance WHERE loans >= 1000 ORDER BY default_rate DESC, 1, 2 LIMIT 1)
    AS segment ON true
LEFT JOIN vintage_trend ON is_largest_deterioration
