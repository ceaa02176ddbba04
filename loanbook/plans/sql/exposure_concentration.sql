-- needs: loans
SELECT addr_state AS state, n AS loans, sum(out_prncp) AS outstanding_exposure,
    max(out_prncp) FILTER (place = ceil(n / 2)) AS median_balance,
    max(out_prncp) FILTER (place = ceil(99 * n / 100)) AS p99_balance,
    sum(out_prncp) FILTER (place > n - ceil(n / 10)) / outstanding_exposure AS top_decile_share,
    sum(out_prncp ^ 2) / outstanding_exposure ^ 2 AS herfindahl_index,
    sum(place * out_prncp - so_far) / (n * outstanding_exposure) AS gini
FROM (
    SELECT addr_state, out_prncp, count(*) OVER (PARTITION BY addr_state) AS n,
        row_number() OVER rising AS place, sum(out_prncp) OVER rising AS so_far
    FROM loans WHERE owing
    WINDOW rising AS (PARTITION BY addr_state ORDER BY out_prncp, source_pos)
)
GROUP BY addr_state, n
