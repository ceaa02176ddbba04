-- needs: file_amounts
SELECT sha256(file_bytes) AS sha256, file_path,
    count(*) OVER (PARTITION BY file_bytes) AS deliveries,
    len(missing) = 0 AS valid,
    ifnull(loaded, 0) AS loaded_records,
    ifnull(funded, 0) AS funded_amount
FROM file_headers
LEFT JOIN (
    SELECT file_path, count(*) AS loaded, sum(funded_amnt) AS funded FROM file_amounts GROUP BY ALL
) USING (file_path)
QUALIFY row_number() OVER (PARTITION BY file_bytes ORDER BY delivered_at, file_path) = 1
