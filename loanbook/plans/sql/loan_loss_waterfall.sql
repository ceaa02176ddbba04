-- needs: loans
SELECT source_pos, recovered AS net_recovery, shortfall AS gross_principal_shortfall,
    shortfall - loss AS principal_recovery_applied, loss AS net_credit_loss,
    receipts - ifnull(funded_amnt, 0) AS net_cash_return
FROM loans
