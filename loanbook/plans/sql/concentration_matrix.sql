-- needs: segment_performance
SELECT segment_type, segment_value, loans, exposure_share, default_rate,
    if(exposure_share > 1 / count(*) OVER (PARTITION BY segment_type), 'large', 'small')
        || if(default_rate > all_rate, '_risky', '_sound') AS quadrant,
    defaults - loans * all_rate AS excess_defaults
FROM segment_performance, matured_portfolio
