-- needs: loans
WITH hazards AS (
    SELECT grade, term AS term_months, age_months::INT AS age_months,
        count(*) FILTER (last_age >= age_months) AS at_risk,
        count(*) FILTER (last_age = age_months AND resolved AND bad) AS defaults,
        count(*) FILTER (last_age = age_months AND resolved AND repaid) AS payoffs,
        defaults / greatest(at_risk, 1) AS default_hazard,
        payoffs / greatest(at_risk, 1) AS payoff_hazard
    FROM (
        SELECT *, least(greatest(if(resolved, months_paid, age), 0), term) AS last_age
        FROM loans WHERE grade IS NOT NULL AND due IS NOT NULL AND (resolved OR owing)
    ) JOIN range(61) AS ages(age_months) ON age_months <= term
    GROUP BY grade, term, age_months
),
paths AS (
    SELECT here.*,
        later.default_hazard * ifnull(product(1 - later.default_hazard - later.payoff_hazard) OVER (
            PARTITION BY grade, term_months, here.age_months ORDER BY later.age_months
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 1) AS chance
    FROM hazards AS here JOIN hazards AS later USING (grade, term_months)
    WHERE later.age_months >= here.age_months
)
SELECT * EXCLUDE chance, sum(chance) AS remaining_pd FROM paths GROUP BY ALL
