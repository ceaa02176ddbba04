-- Each record of the extract once per risk dimension.
-- needs: loans
SELECT *,
    unnest(['grade', 'sub_grade', 'purpose', 'term', 'state',
        'interest_rate_band', 'dti_band', 'income_band', 'loan_amount_band']) AS segment_type,
    unnest([grade, sub_grade, purpose, term::TEXT, addr_state,
        interest_rate_band, dti_band, income_band, loan_amount_band]) AS segment_value
FROM loans
