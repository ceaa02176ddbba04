-- needs: scored_loans
SELECT scenario_key, segment_type, segment_value, count(*) AS loans,
    sum(out_prncp) AS exposure_at_default, sum(el) AS expected_loss,
    exposure_at_default / sum(exposure_at_default) OVER breakdown AS exposure_share,
    expected_loss / nullif(sum(expected_loss) OVER breakdown, 0) AS loss_share
FROM (
    SELECT *, unnest(['grade', 'status', 'vintage']) AS segment_type,
        unnest([grade, loan_status, ifnull(issue_year::TEXT, 'unknown')]) AS segment_value
    FROM scored_loans
)
GROUP BY scenario_key, segment_type, segment_value
WINDOW breakdown AS (PARTITION BY scenario_key, segment_type)
