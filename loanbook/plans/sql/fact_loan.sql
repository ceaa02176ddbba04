-- needs: loans
SELECT
    ifnull(id, concat('row-', rank() OVER (ORDER BY source_pos))) AS loan_id,
    rank() OVER (ORDER BY source_pos) AS source_row_number,
    loan_amnt AS loan_amount, funded_amnt AS funded_amount, out_prncp AS outstanding_principal,
    term AS term_months, int_rate AS interest_rate, grade, sub_grade, annual_inc AS annual_income,
    issue_d AS issue_date, issue_year, due AS contractual_maturity_date,
    due < DATE '2019-01-01' AS is_contractually_mature, age AS months_on_book,
    if(term > age, term - age, 0) AS remaining_contract_months,
    loan_status, purpose, dti, addr_state AS state, earliest_cr_line AS earliest_credit_line,
    total_pymnt AS total_payment, total_rec_prncp AS principal_received,
    total_rec_int AS interest_received, total_rec_late_fee AS late_fees_received,
    recoveries, collection_recovery_fee, recovered AS net_recovery,
    shortfall - loss AS principal_recovery_applied, shortfall AS gross_principal_shortfall,
    loss AS net_credit_loss, receipts - ifnull(funded_amnt, 0) AS net_cash_return,
    last_pymnt_d AS last_payment_date, last_credit_pull_d AS last_credit_pull_date,
    bad AS is_default_strict, repaid AS is_non_default_strict, late AS is_delinquent,
    charged_off AS is_charged_off, owing AS is_open_book, bad OR repaid AS is_model_eligible,
    COLUMNS('_band$')
FROM loans
