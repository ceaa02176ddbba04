-- needs: saved_scenarios_upsert, priced_requests
SELECT scenario_id, priced_requests.* EXCLUDE request_id,
    expected_loss / nullif(baseline_expected_loss, 0) AS loss_multiple
FROM saved_scenarios_upsert JOIN priced_requests USING (request_id)
