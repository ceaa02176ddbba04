-- needs: open_book_segments
SELECT low.name AS low_grade, low.loans AS low_loans, low.rate AS low_rate,
    high.name AS high_grade, high.loans AS high_loans, high.rate AS high_rate,
    high.rate / low.rate AS spread_multiple
FROM (
    SELECT
        list_sort(list({rate: delinquent_exposure_rate, name: segment_value, loans: loans}))
            AS ranked,
        ranked[1] AS low, ranked[-1] AS high
    FROM open_book_segments
    WHERE segment_type = 'grade' AND loans >= 1000 AND delinquent_exposure_rate > 0
    HAVING count(*) > 1
)
