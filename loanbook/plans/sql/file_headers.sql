-- Each delivered file's header, and the loan columns that it lacks.
-- needs: file_rows, loan_columns
SELECT source_files.*,
    [regexp_replace(name, '^\s+|\s+$', '', 'g') FOR name IN ifnull(fields, [])] AS header,
    [name FOR name IN required IF NOT list_contains(
        [regexp_replace(field, '^\s+|\s+$', '', 'g') FOR field IN ifnull(fields, [])], name
    )] AS missing
FROM source_files
LEFT JOIN (SELECT * FROM file_rows WHERE record_number = 0) USING (file_path),
    (SELECT list(column_name ORDER BY column_name) AS required FROM loan_columns)
