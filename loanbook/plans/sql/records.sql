-- Typed records with their classes, populations, losses and bands.
-- needs: typed_records
SELECT *,
    year(issue_d)::INT AS issue_year,
    (issue_d + to_months(term))::DATE AS due,
    (2019 - year(issue_d)) * 12 + 4 - month(issue_d) AS age,
    datediff('month', issue_d, last_pymnt_d) AS months_paid,
    loan_status IN ('Charged Off', 'Does not meet the credit policy. Status:Charged Off')
        AS charged_off,
    loan_status IN ('Fully Paid', 'Does not meet the credit policy. Status:Fully Paid') AS repaid,
    loan_status IN ('In Grace Period', 'Late (16-30 days)', 'Late (31-120 days)') AS late,
    charged_off OR loan_status = 'Default' AS bad,
    late OR loan_status IN ('Current', 'Default') AS running,
    running AND out_prncp > 0 IS TRUE AS owing,
    (bad OR repaid) AND issue_d IS NOT NULL AND funded_amnt IS NOT NULL AS resolved,
    resolved AND due < DATE '2019-01-01' AS matured,
    round(abs(total_rec_prncp + total_rec_int + total_rec_late_fee + recoveries - total_pymnt), 8)
        > 0.02 AS cash_break,
    greatest(0, ifnull(recoveries, 0) - ifnull(collection_recovery_fee, 0)) AS recovered,
    greatest(0, ifnull(funded_amnt, 0) - ifnull(total_rec_prncp, 0)) AS unpaid,
    if(charged_off, unpaid, 0) AS shortfall,
    greatest(0, shortfall - recovered) AS loss,
    ifnull(total_pymnt, 0) - ifnull(collection_recovery_fee, 0) AS receipts,
    ['<10%', '10-14.99%', '15-19.99%', '20%+'][
        1 + (int_rate >= 10)::INT + (int_rate >= 15)::INT + (int_rate >= 20)::INT
    ] AS interest_rate_band,
    ['<10', '10-19.99', '20-29.99', '30+'][
        1 + (dti >= 10)::INT + (dti >= 20)::INT + (dti >= 30)::INT
    ] AS dti_band,
    ['<$40k', '$40k-$74,999', '$75k-$124,999', '$125k+'][
        1 + (annual_inc >= 40000)::INT + (annual_inc >= 75000)::INT + (annual_inc >= 125000)::INT
    ] AS income_band,
    ['<$5k', '$5k-$14,999', '$15k-$24,999', '$25k+'][
        1 + (funded_amnt >= 5000)::INT + (funded_amnt >= 15000)::INT + (funded_amnt >= 25000)::INT
    ] AS loan_amount_band,
    timezone('UTC', received_at)::DATE AS received_day
FROM typed_records
