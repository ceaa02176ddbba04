-- needs: segment_performance
SELECT segment_type,
    low.name AS low_segment, low.loans AS low_loans, low.rate AS low_rate,
    high.name AS high_segment, high.loans AS high_loans, high.rate AS high_rate,
    100 * (high.rate - low.rate) AS gap_pp,
    if(low.rate = 0, 0, high.rate / low.rate) AS risk_multiple
FROM (
    SELECT segment_type,
        list_sort(list({rate: default_rate, name: segment_value, loans: loans})) AS ranked,
        ranked[1] AS low, ranked[-1] AS high
    FROM segment_performance
    WHERE loans >= 1000
        AND segment_type NOT IN ('sub_grade', 'state', 'income_band', 'loan_amount_band')
    GROUP BY segment_type HAVING count(*) > 1
)
