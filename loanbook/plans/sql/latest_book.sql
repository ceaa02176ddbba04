-- Each loan's last version of all.
-- needs: versions
SELECT * FROM versions WHERE recency = 1
