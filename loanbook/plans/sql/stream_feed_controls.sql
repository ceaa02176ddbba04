-- needs: updates
SELECT received_day, sum(deliveries)::BIGINT AS deliveries, count(*) AS updates,
    sum(deliveries - 1)::BIGINT AS replays,
    count(*) FILTER (received_day - as_of_date > 7) AS late_updates,
    count(*) - count(id) AS blank_ids, count(*) FILTER (cash_break) AS cash_breaks,
    max(received_day - as_of_date)::INT AS max_delay_days,
    blank_ids = 0 AND cash_breaks = 0 AS passed
FROM updates GROUP BY received_day
