-- The id and amount lent of each record in a valid delivered file, and whether its cash breaks.
-- needs: ingest_source_files
WITH sent AS (
    SELECT *, COLUMNS('^(funded_amnt|total_.*|recoveries)$') AS "n_\1" FROM ingest_source_files
),
typed AS (
    SELECT file_path, record_number, nullif(trim(id, ' '), '') AS id,
        CASE WHEN regexp_full_match(COLUMNS('^n_(.*)'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(COLUMNS('^n_(.*)') AS DOUBLE))
            THEN try_cast(COLUMNS('^n_(.*)') AS DOUBLE) END AS "\1"
    FROM sent
)
SELECT file_path, record_number, id, funded_amnt,
    round(abs(total_rec_prncp + total_rec_int + total_rec_late_fee + recoveries - total_pymnt), 8)
        > 0.02 AS breaks
FROM typed
