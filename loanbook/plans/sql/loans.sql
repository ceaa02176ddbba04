-- The extract's records.
-- needs: records
SELECT * FROM records WHERE source_pos IS NOT NULL
