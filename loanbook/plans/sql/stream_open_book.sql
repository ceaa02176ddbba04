-- needs: latest_book
SELECT addr_state AS state, loan_status, count(*) AS loans, sum(out_prncp) AS outstanding_exposure,
    outstanding_exposure / sum(outstanding_exposure) OVER (PARTITION BY addr_state)
        AS state_exposure_share
FROM latest_book WHERE owing GROUP BY addr_state, loan_status
