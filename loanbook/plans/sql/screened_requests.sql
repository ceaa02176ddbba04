-- Distinct what-if requests with their scope tidied and their verdict.
SELECT DISTINCT * REPLACE (
        nullif(upper(trim(grade, ' ')), '') AS grade,
        nullif(upper(trim(addr_state, ' ')), '') AS addr_state
    ),
    CASE WHEN (pd_multiplier > 0 AND pd_multiplier <= 10) IS NOT TRUE THEN 'bad_multiplier'
        WHEN isnan(lgd) OR lgd < 0 OR lgd > 1 THEN 'bad_lgd'
        ELSE 'priced' END AS verdict
FROM scenario_requests
