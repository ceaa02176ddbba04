-- needs: loans
SELECT population_scope, source_pos,
    if(population_scope LIKE 'open%', out_prncp, funded_amnt) AS exposure, bad AS is_default
FROM (
    SELECT *,
        unnest(['resolved', 'fully_matured', 'benchmark', 'open', 'open_graded'])
            AS population_scope,
        unnest([
            resolved, matured, matured AND grade IS NOT NULL, owing, owing AND grade IS NOT NULL
        ]) AS belongs
    FROM loans
)
WHERE belongs
