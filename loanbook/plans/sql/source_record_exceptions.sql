-- needs: file_amounts
SELECT file_path, record_number, id AS loan_id,
    if(breaks, ['cash_break'], []) || if(repeats, ['repeated_id'], []) AS reasons,
    if(repeats, first_path, NULL) AS first_file_path,
    if(repeats, first_number, NULL) AS first_record_number
FROM (
    SELECT *, id IS NOT NULL AND row_number() OVER namesakes > 1 AS repeats,
        first(file_path) OVER namesakes AS first_path,
        first(record_number) OVER namesakes AS first_number
    FROM file_amounts
    WINDOW namesakes AS (PARTITION BY id ORDER BY file_path, record_number)
)
WHERE breaks OR repeats
