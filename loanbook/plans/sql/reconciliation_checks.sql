-- needs: fact_loan, open_book_summary, expected_loss_summary, credit_economics_summary
SELECT check_name, actual::DOUBLE AS actual_value, expected::DOUBLE AS expected_value,
    slack::DOUBLE AS tolerance, actual BETWEEN expected - slack AND expected + slack AS passed
FROM (VALUES
    ('unique_loan_grain',
        (SELECT ifnull(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM fact_loan GROUP BY loan_id)),
        0, 0),
    ('cash_flow_identity', (SELECT count(*) FROM loans WHERE cash_break), 0, 0),
    ('open_book_summary_ead', (SELECT outstanding_exposure FROM open_book_summary),
        (SELECT sum(out_prncp) FROM loans WHERE owing), 0.05),
    ('expected_loss_population_ead',
        (SELECT sum(out_prncp) FROM scored_loans WHERE scenario_key = 'baseline'),
        (SELECT sum(out_prncp) FROM loans WHERE owing AND grade IS NOT NULL), 0.05),
    ('scenario_ead_consistency',
        (SELECT round(max(a.exposure_at_default - b.exposure_at_default), 4)
            FROM expected_loss_summary AS a, expected_loss_summary AS b),
        0, 0.05),
    ('lgd_recovery_identity',
        (SELECT observed_recovery_rate + observed_lgd_proxy FROM credit_economics_summary), 1, 1e-9)
) AS checks(check_name, actual, expected, slack)
