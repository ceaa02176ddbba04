-- needs: monthly_books, latest_book, loan_columns
SELECT later.id AS loan_id, if(earlier.id IS NULL, 'added', 'changed') AS change_type,
    [
        name FOR name IN compared
        IF earlier.id IS NOT NULL AND replace(to_json(earlier) -> name, '-0.0', '0.0')
            IS DISTINCT FROM replace(to_json(later) -> name, '-0.0', '0.0')
    ] AS changed_columns,
    earlier.loan_status AS old_status, later.loan_status AS new_status,
    earlier.out_prncp AS old_balance, later.out_prncp AS new_balance
FROM latest_book AS later
LEFT JOIN monthly_books AS earlier ON earlier.id = later.id AND book_date = DATE '2019-04-01',
    (SELECT list(column_name ORDER BY column_name) AS compared FROM loan_columns)
WHERE later.update_id IS NOT NULL AND (earlier.id IS NULL OR len(changed_columns) > 0)
