-- needs: expected_loss_summary
SELECT scenario_key, (row_number() OVER (ORDER BY pd_multiplier, scenario_key))::INT AS position,
    money[1] AS loss_text, shares[1] AS rate_text, shares[2] AS pd_text, shares[3] AS lgd_text,
    money[2] AS change_text, shares[4] AS relative_change_text,
    ['decrease', 'none', 'increase'][2 + sign(expected_loss_change)] AS direction
FROM (
    SELECT *,
        [
            CASE WHEN abs(x) < 1e3 THEN format('${:,.0f}', x)
                WHEN abs(x) < 1e6 THEN format('${:,.1f}K', round_even(x / 1e2, 0) / 10)
                WHEN abs(x) < 1e9 THEN format('${:,.1f}M', round_even(x / 1e5, 0) / 10)
                ELSE format('${:,.2f}B', round_even(x / 1e7, 0) / 100) END
            FOR x IN [expected_loss, expected_loss_change]
        ] AS money,
        [
            format('{:.2f}%', 100 * x) FOR x IN [
                expected_loss_rate, exposure_weighted_pd, exposure_weighted_lgd,
                expected_loss_relative_change
            ]
        ] AS shares
    FROM expected_loss_summary
)
