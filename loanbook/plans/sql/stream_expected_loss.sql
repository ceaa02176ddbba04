-- needs: scored_records
SELECT update_id, scenario_key, id AS loan_id, out_prncp AS exposure_at_default,
    pd AS scenario_pd, el AS expected_loss
FROM scored_records WHERE update_id IS NOT NULL
