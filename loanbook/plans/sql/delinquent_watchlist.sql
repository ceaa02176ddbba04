-- needs: loans
SELECT addr_state AS state, (row_number() OVER falling)::INT AS priority, source_pos, grade,
    loan_status, out_prncp AS outstanding_principal,
    sum(out_prncp) OVER falling / sum(out_prncp) OVER (PARTITION BY addr_state) AS cumulative_share
FROM loans WHERE owing AND late
WINDOW falling AS (PARTITION BY addr_state ORDER BY out_prncp DESC, source_pos)
QUALIFY priority <= 25
