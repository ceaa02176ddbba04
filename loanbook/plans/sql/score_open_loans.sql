-- needs: scored_loans
SELECT source_pos, scenario_key, grade, loan_status, out_prncp AS exposure_at_default,
    pd AS scenario_pd, lgd AS scenario_lgd, el AS expected_loss
FROM scored_loans
