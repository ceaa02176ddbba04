-- needs: policy_loans
WITH scored AS (
    SELECT policy_key, out_prncp, is_bad, is_open,
        avg(is_bad::INT) FILTER (is_matured) OVER book AS prior_pd,
        ifnull(
            sum(lost) FILTER (is_matured) OVER book
                / nullif(sum(written_off) FILTER (is_matured) OVER book, 0),
            fallback_lgd
        ) AS prior_lgd,
        ifnull(
            (count(*) FILTER (is_matured AND is_bad) OVER peers
                    + pd_smoothing_observations * prior_pd)
                / nullif(count(*) FILTER (is_matured) OVER peers + pd_smoothing_observations, 0),
            prior_pd
        ) AS pd,
        (sum(if(is_matured, lost, 0)) OVER peers + lgd_smoothing_exposure * prior_lgd)
            / (sum(if(is_matured, written_off, 0)) OVER peers + lgd_smoothing_exposure) AS lgd
    FROM policy_loans JOIN risk_policies USING (policy_key)
    WHERE grade IS NOT NULL
    WINDOW book AS (PARTITION BY policy_key), peers AS (PARTITION BY policy_key, grade)
),
checked AS (
    SELECT policy_key,
        (snapshot_date IS NOT NULL AND fallback_lgd > 0 AND fallback_lgd <= 1
            AND isfinite(lgd_smoothing_exposure) AND lgd_smoothing_exposure > 0
            AND pd_smoothing_observations >= 0) IS TRUE AS valid
    FROM risk_policies
)
SELECT checked.policy_key, scenario_key, valid,
    if(valid, count(out_prncp), NULL) AS loans,
    sum(out_prncp) AS exposure_at_default,
    sum(out_prncp * lgd * if(is_bad, 1, least(1, pd * pd_multiplier))) AS expected_loss,
    expected_loss / exposure_at_default AS expected_loss_rate
FROM stress_scenarios,
    checked LEFT JOIN scored ON scored.policy_key = checked.policy_key AND valid AND is_open
GROUP BY checked.policy_key, scenario_key, valid
