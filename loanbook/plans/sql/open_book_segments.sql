-- needs: loans
SELECT segment_type, segment_value, count(*) AS loans, sum(out_prncp) AS outstanding_exposure,
    outstanding_exposure / (SELECT sum(out_prncp) FROM loans WHERE owing) AS exposure_share,
    sum(out_prncp * int_rate) / outstanding_exposure AS weighted_average_interest_rate,
    sum(out_prncp) FILTER (late) / outstanding_exposure AS delinquent_exposure_rate,
    sum(out_prncp * age) / outstanding_exposure AS exposure_weighted_months_on_book
FROM (
    SELECT *, unnest(['grade', 'status', 'term', 'purpose', 'state']) AS segment_type,
        unnest([grade, loan_status, term::TEXT, purpose, addr_state]) AS segment_value
    FROM loans WHERE owing
)
WHERE segment_value IS NOT NULL
GROUP BY segment_type, segment_value
