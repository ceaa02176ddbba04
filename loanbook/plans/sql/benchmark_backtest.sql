-- needs: loans
WITH scored AS (
    SELECT issue_year, bad,
        round(
            (count(*) FILTER (early AND bad) OVER peers
                    + 100 * avg(bad::INT) FILTER (early) OVER ())
                / (count(*) FILTER (early) OVER peers + 100),
            14
        ) AS pd
    FROM (SELECT *, issue_year <= 2013 AS early FROM loans WHERE matured AND grade IS NOT NULL)
    WINDOW peers AS (PARTITION BY grade)
),
ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY issue_year ORDER BY pd)
            + (count(*) OVER (PARTITION BY issue_year, pd) - 1) / 2 AS mid_rank,
        avg(bad::INT) OVER (PARTITION BY issue_year ORDER BY pd DESC) AS rate_from_here_up
    FROM scored WHERE pd IS NOT NULL
)
SELECT issue_year, count(*) AS loans, count(*) FILTER (bad) AS defaults, avg(pd) AS mean_pd,
    avg(pd - bad::INT) AS calibration_gap, avg((pd - bad::INT) ^ 2) AS brier_score,
    (avg(mid_rank) FILTER (bad) - (defaults + 1) / 2) / nullif(loans - defaults, 0) AS roc_auc,
    avg(rate_from_here_up) FILTER (bad) AS pr_auc
FROM ranked GROUP BY issue_year
