-- Every version of every loan; recency 1 is the last.
-- needs: records
SELECT *,
    row_number() OVER (
        PARTITION BY id ORDER BY as_of_date DESC, update_id DESC NULLS LAST, source_pos DESC
    ) AS recency
FROM records WHERE id IS NOT NULL
