-- needs: latest_book
SELECT book.id AS loan_id, book.as_of_date, book.update_id, 'unchanged' AS change_type,
    sent.* EXCLUDE (source_pos, id, home_ownership, emp_title, borrower_note)
FROM latest_book AS book JOIN raw_loans AS sent USING (source_pos)
UNION ALL BY NAME
SELECT DISTINCT book.id AS loan_id, book.as_of_date, book.update_id,
    if(book.id IN (SELECT trim(id, ' ') FROM raw_loans), 'updated', 'inserted') AS change_type,
    sent.* EXCLUDE (update_id, as_of_date, received_at, id)
FROM latest_book AS book JOIN loan_updates AS sent USING (update_id)
