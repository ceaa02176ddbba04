-- needs: loans
SELECT issue_year, term AS term_months, age_months::INT AS age_months, count(*) AS cohort_loans,
    count(*) FILTER (gone) AS cumulative_charge_offs,
    sum(if(gone, loss, 0)) AS cumulative_net_loss,
    cumulative_charge_offs / cohort_loans AS charge_off_rate,
    cumulative_net_loss / nullif(sum(funded_amnt), 0) AS loss_rate,
    bool_and(age >= age_months) AS fully_observed
FROM (
    SELECT *, charged_off AND least(ifnull(months_paid, 0), term) <= age_months AS gone
    FROM loans JOIN range(61) AS ages(age_months) ON age_months <= term
    WHERE issue_year IS NOT NULL AND funded_amnt IS NOT NULL
)
GROUP BY issue_year, term, age_months
