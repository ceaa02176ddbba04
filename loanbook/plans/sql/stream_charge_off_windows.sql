-- needs: updates
SELECT as_of_date - back::INT AS window_start, grade, count(*) AS updates,
    count(*) FILTER (charged_off) AS charge_off_reports, sum(loss) AS reported_net_loss,
    avg((charged_off IS TRUE)::INT) AS charge_off_share
FROM updates, range(28) AS days(back)
WHERE received_day - as_of_date <= 30 AND isodow(as_of_date - back::INT) = 1
GROUP BY ALL
