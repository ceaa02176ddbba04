-- needs: segment_performance
SELECT segment_value AS purpose, default_contribution, exposure_share
FROM segment_performance WHERE segment_type = 'purpose'
QUALIFY row_number() OVER (ORDER BY defaults DESC, segment_value) = 1
