-- needs: loans
SELECT count(*) AS loans, sum(out_prncp) AS outstanding_exposure,
    count(*) FILTER (NOT late AND NOT bad) AS current_loans,
    sum(out_prncp) FILTER (NOT late AND NOT bad) AS current_exposure,
    count(*) FILTER (late) AS delinquent_loans, sum(out_prncp) FILTER (late) AS delinquent_exposure,
    count(*) FILTER (bad) AS default_loans, sum(out_prncp) FILTER (bad) AS default_exposure,
    delinquent_exposure / outstanding_exposure AS delinquent_exposure_rate,
    sum(out_prncp * int_rate) / outstanding_exposure AS weighted_average_interest_rate,
    sum(out_prncp * age) / outstanding_exposure AS exposure_weighted_months_on_book
FROM loans WHERE owing
