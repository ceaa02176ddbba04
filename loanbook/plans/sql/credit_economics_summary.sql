-- needs: economics_by_segment
SELECT * EXCLUDE (segment_type, segment_value, lent)
FROM economics_by_segment WHERE segment_type IS NULL
