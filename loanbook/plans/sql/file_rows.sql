-- The records of well-formed delivered files as lists of fields; number 0 is the header.
SELECT file_path, record_number,
    [
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(',' || record, ',((?:[^",]|"[^"]*")*)', 1)
    ] AS fields
FROM (
    SELECT file_path, unnest(records) AS record,
        generate_subscripts(records, 1) - 1 AS record_number
    FROM (
        SELECT file_path,
            regexp_extract_all(ltrim(decode(file_bytes), chr(65279)), '(?:[^"\r\n]|"[^"]*")+')
                AS records
        FROM source_files
    )
)
