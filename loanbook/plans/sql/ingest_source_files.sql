-- needs: file_headers
PIVOT (
    SELECT file_path, record_number, column_name,
        nullif(fields[list_position(header, column_name)], '') AS field
    FROM file_rows JOIN file_headers USING (file_path), loan_columns
    WHERE len(missing) = 0 AND record_number > 0
)
ON column_name IN (
    id, loan_amnt, funded_amnt, out_prncp, term, int_rate, grade, sub_grade, annual_inc, issue_d,
    loan_status, purpose, dti, addr_state, earliest_cr_line, total_pymnt, total_rec_prncp,
    total_rec_int, total_rec_late_fee, recoveries, collection_recovery_fee, last_pymnt_d,
    last_credit_pull_d
)
USING any_value(field)
GROUP BY file_path, record_number
