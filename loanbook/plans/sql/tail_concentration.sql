-- needs: loans
SELECT count(*) FILTER (in_tail) AS tail_loans,
    sum(funded_amnt) FILTER (in_tail) AS tail_exposure,
    (sum(bad::INT) FILTER (in_tail))::BIGINT AS tail_defaults,
    count(*) AS portfolio_loans, sum(funded_amnt) AS portfolio_exposure,
    sum(bad::INT)::BIGINT AS portfolio_defaults,
    tail_exposure / nullif(portfolio_exposure, 0) AS exposure_share,
    tail_defaults / nullif(portfolio_defaults, 0) AS default_share
FROM (SELECT *, grade SIMILAR TO '[EFG]' AS in_tail FROM loans WHERE matured)
