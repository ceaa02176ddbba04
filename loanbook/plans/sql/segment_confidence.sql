-- needs: segment_performance
WITH intervals AS (
    SELECT *, pow(1.959963984540054, 2) / loans AS pull,
        (default_rate + pull / 2) / (1 + pull) AS middle,
        sqrt(pull * default_rate * (1 - default_rate) + pull * pull / 4) / (1 + pull) AS reach
    FROM segment_performance, matured_portfolio
)
SELECT segment_type, segment_value, loans, defaults, default_rate,
    middle - reach AS lower_rate, middle + reach AS upper_rate,
    CASE WHEN round(lower_rate - all_rate, 12) > 0 THEN 'riskier'
        WHEN round(upper_rate - all_rate, 12) < 0 THEN 'safer'
        ELSE 'undecided' END AS verdict
FROM intervals
