-- needs: loans, loan_columns
SELECT column_name,
    count(source_pos) FILTER (ifnull(trim(sent, ' '), '') = '') AS blank_values,
    count(source_pos) FILTER (trim(sent, ' ') <> '' AND parsed IS NULL) AS unreadable_values,
    count(parsed) FILTER (parsed <> '') AS readable_values,
    count(DISTINCT if(parsed = '-0.0', '0.0', parsed)) FILTER (parsed <> '') AS distinct_values
FROM loan_columns
LEFT JOIN (
    FROM raw_loans UNPIVOT INCLUDE NULLS (sent FOR column_name IN (COLUMNS(* EXCLUDE source_pos)))
) USING (column_name)
LEFT JOIN (
    FROM (SELECT source_pos, COLUMNS(* EXCLUDE source_pos)::TEXT FROM loans)
    UNPIVOT (parsed FOR column_name IN (COLUMNS(* EXCLUDE source_pos)))
) USING (column_name, source_pos)
GROUP BY column_name
