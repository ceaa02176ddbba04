-- needs: vintage_performance
SELECT * FROM vintage_performance
