-- needs: latest_book
SELECT segment_type, segment_value, count(*) AS loans, count(*) FILTER (bad) AS defaults,
    sum(funded_amnt) AS funded_exposure, sum(loss) AS net_credit_loss,
    avg(bad::INT) AS default_rate, sum(loss) / nullif(sum(funded_amnt), 0) AS net_credit_loss_rate
FROM (
    SELECT *, unnest(['grade', 'term', 'purpose', 'state']) AS segment_type,
        unnest([grade, term::TEXT, purpose, addr_state]) AS segment_value
    FROM latest_book WHERE resolved
)
WHERE segment_value IS NOT NULL GROUP BY ALL
