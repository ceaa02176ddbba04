-- needs: file_amounts
SELECT file_path,
    count(record_number) AS records,
    records - count(id) AS blank_ids,
    count(id) - count(DISTINCT id) AS duplicate_ids,
    count(*) FILTER (breaks) AS cash_breaks,
    count(DISTINCT id) FILTER (files > 1) AS ids_in_other_files,
    duplicate_ids + cash_breaks + ids_in_other_files = 0 AS passed
FROM file_headers
LEFT JOIN file_amounts USING (file_path)
LEFT JOIN (SELECT id, count(DISTINCT file_path) AS files FROM file_amounts GROUP BY id) USING (id)
WHERE len(missing) = 0
GROUP BY file_path
