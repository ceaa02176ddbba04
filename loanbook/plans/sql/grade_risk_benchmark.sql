-- needs: portfolio_priors
SELECT grades.*,
    (grades.defaults + 100 * overall_pd) / (grades.reference_loans + 100) AS benchmark_pd,
    (grades.net_credit_loss + 1e6 * overall_lgd) / (grades.gross_principal_shortfall + 1e6)
        AS benchmark_lgd,
    overall_pd, overall_lgd
FROM portfolio_priors, (
    SELECT grade, count(*) FILTER (matured) AS reference_loans,
        count(*) FILTER (matured AND bad) AS defaults,
        sum(if(matured, shortfall, 0)) AS gross_principal_shortfall,
        sum(if(matured, loss, 0)) AS net_credit_loss
    FROM loans WHERE grade IS NOT NULL GROUP BY grade
) AS grades
