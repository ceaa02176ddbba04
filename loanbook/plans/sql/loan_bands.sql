-- needs: loans
SELECT source_pos, COLUMNS('_band$') FROM loans
