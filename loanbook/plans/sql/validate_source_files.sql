-- needs: file_headers
SELECT file_path,
    file_bytes IS NOT NULL AS file_exists,
    len(missing) = 0 IS TRUE AS valid,
    octet_length(file_bytes) AS file_size_bytes,
    len(header)::INT AS column_count,
    23 AS required_column_count,
    ifnull(missing, (SELECT list(column_name ORDER BY column_name) FROM loan_columns))
        AS missing_columns,
    if(file_exists, ifnull(filled, 0), NULL) AS row_count,
    sha256(file_bytes) AS sha256
FROM file_headers
FULL JOIN source_manifest USING (file_path)
LEFT JOIN (
    SELECT file_path, count(*) AS filled FROM file_rows
    WHERE record_number > 0 AND regexp_matches(array_to_string(fields, ''), '\S')
    GROUP BY ALL
) USING (file_path)
