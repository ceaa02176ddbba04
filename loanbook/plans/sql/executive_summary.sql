-- needs: loans
SELECT count(*) AS resolved_loans,
    count(*) FILTER (matured) AS matured_loans,
    sum(funded_amnt) AS resolved_exposure,
    sum(funded_amnt) FILTER (matured) AS matured_exposure,
    sum(bad::INT)::BIGINT AS resolved_defaults,
    (sum(bad::INT) FILTER (matured))::BIGINT AS matured_defaults,
    avg(bad::INT) AS resolved_default_rate,
    avg(bad::INT) FILTER (matured) AS matured_default_rate,
    sum(funded_amnt) FILTER (bad) / nullif(resolved_exposure, 0) AS resolved_exposure_default_rate,
    sum(funded_amnt) FILTER (bad AND matured) / nullif(matured_exposure, 0)
        AS matured_exposure_default_rate,
    avg((matured IS TRUE)::INT) AS matured_population_retention_rate,
    matured_default_rate * 100 - resolved_default_rate * 100 AS default_rate_change_pp,
    matured_default_rate / nullif(resolved_default_rate, 0) - 1 AS default_rate_relative_change
FROM loans WHERE resolved
