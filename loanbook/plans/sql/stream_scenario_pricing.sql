-- needs: priced_requests
SELECT request_id, scenario_id, verdict, loans, exposure_at_default, expected_loss
FROM screened_requests LEFT JOIN priced_requests USING (request_id)
