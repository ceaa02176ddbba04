-- The feed's distinct updates.
-- needs: records
SELECT * FROM records WHERE update_id IS NOT NULL
