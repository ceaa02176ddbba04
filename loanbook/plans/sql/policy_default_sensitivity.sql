-- needs: policy_loans
SELECT *,
    100 * (matured_default_rate - resolved_default_rate) AS default_rate_change_pp,
    100 * (
        matured_default_rate - max(matured_default_rate) FILTER (policy_key = 'standard') OVER ()
    ) AS vs_standard_pp
FROM (
    SELECT policy_key,
        count(*) FILTER (is_resolved) AS resolved_loans,
        count(*) FILTER (is_resolved AND is_bad) AS resolved_defaults,
        count(*) FILTER (is_matured) AS matured_loans,
        count(*) FILTER (is_matured AND is_bad) AS matured_defaults,
        avg(is_bad::INT) FILTER (is_resolved) AS resolved_default_rate,
        avg(is_bad::INT) FILTER (is_matured) AS matured_default_rate
    FROM policy_loans GROUP BY ALL
)
