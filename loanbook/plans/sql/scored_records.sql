-- Every open record, of the extract or the feed, that has a benchmark, under every scenario.
-- needs: grade_risk_benchmark
SELECT records.*, stress_scenarios.*, benchmark_pd, benchmark_lgd AS lgd,
    if(bad, 1, least(1, benchmark_pd * pd_multiplier)) AS pd,
    out_prncp * pd * lgd AS el
FROM records JOIN grade_risk_benchmark USING (grade), stress_scenarios
WHERE owing
