-- The extract's open, graded loans under every scenario.
-- needs: scored_records
SELECT * FROM scored_records WHERE source_pos IS NOT NULL
