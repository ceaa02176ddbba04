-- The extract's records and the feed's distinct updates, with every loan column typed.
SELECT
    source_pos, update_id, received_at, deliveries,
    coalesce(as_of_date, DATE '2019-04-01') AS as_of_date,
    nullif(trim(id, ' '), '') AS id,
    CASE WHEN regexp_full_match(COLUMNS('^n_(.*)'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(COLUMNS('^n_(.*)') AS DOUBLE))
        THEN try_cast(COLUMNS('^n_(.*)') AS DOUBLE) END AS "\1",
    CASE WHEN regexp_full_match(COLUMNS('^(.*_d)$'), ' *[A-Za-z]{3}-\d\d *')
            THEN try_strptime(trim(COLUMNS('^(.*_d)$')), '%b-%y')
        WHEN regexp_full_match(COLUMNS('^(.*_d)$'), ' *[A-Za-z]{3}-\d{4} *')
            THEN try_strptime(trim(COLUMNS('^(.*_d)$')), '%b-%Y') END::DATE AS "\1",
    nullif(regexp_extract(term, '36|60'), '')::INT AS term,
    upper(trim(nullif(COLUMNS('^(grade|sub_grade|addr_state)$'), ''), ' ')) AS "\1",
    lower(trim(nullif(purpose, ''), ' ')) AS purpose,
    trim(nullif(COLUMNS('^(loan_status|earliest_cr_line)$'), ''), ' ') AS "\1"
FROM (
    SELECT *,
        COLUMNS('^(.*_amnt|out_prncp|annual_inc|dti|total_.*|recoveries|collection_.*)$')
            AS "n_\1",
        replace(int_rate, '%', '') AS n_int_rate
    FROM (
        SELECT * FROM raw_loans
        UNION ALL BY NAME
        SELECT *, count(*) AS deliveries FROM loan_updates GROUP BY ALL
    )
)
