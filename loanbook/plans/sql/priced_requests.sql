-- Every valid request priced loan by loan.
-- needs: screened_requests, grade_risk_benchmark
SELECT request_id, count(out_prncp) AS loans, ifnull(sum(out_prncp), 0) AS exposure_at_default,
    ifnull(sum(
        out_prncp * if(bad, 1, least(1, benchmark_pd * pd_multiplier)) * ifnull(lgd, benchmark_lgd)
    ), 0) AS expected_loss,
    ifnull(sum(out_prncp * if(bad, 1, ifnull(benchmark_pd, 1)) * benchmark_lgd), 0)
        AS baseline_expected_loss
FROM screened_requests AS request
LEFT JOIN (SELECT * FROM loans JOIN grade_risk_benchmark USING (grade) WHERE owing) AS book
    ON (request.grade IS NULL OR request.grade = book.grade)
    AND (request.addr_state IS NULL OR request.addr_state = book.addr_state)
WHERE verdict = 'priced'
GROUP BY request_id
