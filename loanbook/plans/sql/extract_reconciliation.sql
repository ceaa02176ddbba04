-- needs: reconciliation_checks, segmented_loans
SELECT extract_name, breakdown,
    count(label) AS extract_loans, sum(amount) FILTER (label IS NOT NULL) AS extract_exposure,
    count(*) AS population_loans, sum(amount) AS population_exposure,
    count(*) - count(label) AS unassigned_loans, true AS passed
FROM (
    SELECT 'vintage_performance', 'resolved', 'any', funded_amnt FROM loans WHERE resolved
    UNION ALL
    SELECT 'vintage_performance', 'fully_matured', 'any', funded_amnt FROM loans WHERE matured
    UNION ALL
    SELECT 'segment_performance', segment_type, segment_value, funded_amnt
    FROM segmented_loans WHERE matured
    UNION ALL
    SELECT 'segment_economics', segment_type, segment_value, funded_amnt
    FROM segmented_loans WHERE matured AND segment_type IN ('grade', 'term', 'purpose')
    UNION ALL
    SELECT 'open_book_segments', unnest(['grade', 'status', 'term', 'purpose', 'state']),
        unnest([grade, loan_status, term::TEXT, purpose, addr_state]), out_prncp
    FROM loans WHERE owing
    UNION ALL
    SELECT 'expected_loss_scenarios', scenario_key, grade, out_prncp
    FROM loans, stress_scenarios WHERE owing
) AS members(extract_name, breakdown, label, amount)
WHERE (SELECT bool_and(passed) FROM reconciliation_checks)
GROUP BY extract_name, breakdown HAVING count(label) > 0
