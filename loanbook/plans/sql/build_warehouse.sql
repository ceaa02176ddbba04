-- needs: reconciliation_checks, data_quality_summary, executive_summary, vintage_performance
-- needs: segment_performance, segment_economics, open_book_segments, expected_loss_scenarios
SELECT table_name, row_count,
    if(table_name LIKE 'mart%' AND (SELECT bool_and(passed) FROM reconciliation_checks),
        row_count, NULL) AS extract_rows
FROM (VALUES
    ('fact_loan', (SELECT count(*) FROM raw_loans)),
    ('dim_scenario', (SELECT count(*) FROM stress_scenarios)),
    ('dim_grade_risk_benchmark', (SELECT count(*) FROM grade_risk_benchmark)),
    ('mart_data_quality_summary', (SELECT count(*) FROM data_quality_summary)),
    ('mart_executive_summary', (SELECT count(*) FROM executive_summary)),
    ('mart_vintage_performance', (SELECT count(*) FROM vintage_performance)),
    ('mart_segment_performance', (SELECT count(*) FROM segment_performance)),
    ('mart_credit_economics_summary', (SELECT count(*) FROM credit_economics_summary)),
    ('mart_segment_economics', (SELECT count(*) FROM segment_economics)),
    ('mart_open_book_summary', (SELECT count(*) FROM open_book_summary)),
    ('mart_open_book_segments', (SELECT count(*) FROM open_book_segments)),
    ('mart_expected_loss_scenarios', (SELECT count(*) FROM expected_loss_scenarios)),
    ('mart_expected_loss_summary', (SELECT count(*) FROM expected_loss_summary)),
    ('mart_reconciliation_checks', (SELECT count(*) FROM reconciliation_checks))
) AS tables(table_name, row_count)
