-- The whole book on the first of each month from April 2019 to January 2020.
-- needs: versions
SELECT versions.*, day::DATE AS book_date
FROM generate_series(DATE '2019-04-01', DATE '2020-01-01', INTERVAL 1 MONTH) AS days(day)
JOIN versions ON as_of_date <= day
QUALIFY recency = min(recency) OVER (PARTITION BY id, day)
