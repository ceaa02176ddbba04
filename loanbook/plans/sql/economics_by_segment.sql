-- Cash and loss figures of matured loans per segment, and for all of them with a null type.
-- needs: loans
SELECT
    CASE 0 WHEN grouping(grade) THEN 'grade' WHEN grouping(term) THEN 'term'
        WHEN grouping(purpose) THEN 'purpose' END AS segment_type,
    coalesce(grade, term::TEXT, purpose) AS segment_value,
    count(*) AS loans, sum(funded_amnt) AS funded_exposure,
    sum(bad::INT)::BIGINT AS defaults, avg(bad::INT) AS default_rate,
    sum(total_pymnt) AS total_cash_received, sum(total_rec_prncp) AS principal_received,
    sum(total_rec_int) AS interest_received, sum(total_rec_late_fee) AS late_fees_received,
    sum(recoveries) AS gross_recoveries, sum(collection_recovery_fee) AS collection_cost,
    sum(recovered) AS net_recoveries, sum(shortfall - loss) AS principal_recoveries_applied,
    sum(shortfall) AS gross_principal_shortfall, sum(loss) AS net_credit_loss,
    nullif(funded_exposure, 0) AS lent,
    1 - sum(loss) / nullif(sum(shortfall), 0) AS observed_recovery_rate,
    1 - observed_recovery_rate AS observed_lgd_proxy,
    sum(loss) / lent AS net_credit_loss_rate,
    sum(total_rec_int) / lent AS interest_income_rate_proxy,
    sum(loss) / nullif(sum(total_rec_int), 0) AS loss_to_interest_ratio,
    interest_income_rate_proxy - net_credit_loss_rate AS pricing_cushion_proxy,
    sum(receipts) / lent - 1 AS net_cash_return_proxy,
    (total_cash_received - collection_cost) / lent AS net_cash_multiple
FROM loans WHERE matured
GROUP BY GROUPING SETS ((), grade, term, purpose)
