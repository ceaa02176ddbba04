-- needs: loans
SELECT source_pos, issue_d AS issue_date, term AS term_months, int_rate AS interest_rate, grade,
    addr_state AS state, loan_status, funded_amnt AS funded_amount,
    out_prncp AS outstanding_principal, loss AS net_credit_loss,
    resolved IS TRUE AS is_resolved, matured IS TRUE AS is_matured, owing IS TRUE AS is_open
FROM loans
