-- needs: screened_requests
SELECT scenario_id, request_id, scenario_name, grade, addr_state, pd_multiplier, lgd,
    count(*) FILTER (verdict = 'priced') OVER (PARTITION BY scenario_id) AS revisions,
    count(*) FILTER (verdict <> 'priced') OVER (PARTITION BY scenario_id) AS rejected
FROM screened_requests
QUALIFY verdict = 'priced' AND row_number() OVER (
    PARTITION BY scenario_id, verdict ORDER BY submitted_at DESC, request_id DESC
) = 1
