-- needs: scored_loans, remaining_life_pd
SELECT scenario_key, scored.grade, count(*) AS loans, sum(out_prncp) AS exposure_at_default,
    sum(el) AS benchmark_expected_loss,
    sum(if(bad OR due IS NULL, el, out_prncp * lgd * least(1, remaining_pd * pd_multiplier)))
        AS remaining_life_expected_loss,
    remaining_life_expected_loss / nullif(sum(el), 0) AS loss_multiple
FROM scored_loans AS scored
LEFT JOIN remaining_life_pd AS life
    ON life.grade = scored.grade AND term_months = term
    AND age_months = least(greatest(age, 0), term)
GROUP BY scenario_key, scored.grade
