-- The names of the 23 loan columns.
SELECT column_name FROM (DESCRIBE loan_updates)
WHERE column_name NOT IN ('update_id', 'as_of_date', 'received_at')
