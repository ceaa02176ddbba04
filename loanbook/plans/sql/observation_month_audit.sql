-- needs: loans
SELECT max(issue_d) AS latest_issue_month,
    max(last_pymnt_d) AS latest_payment_month,
    max(last_credit_pull_d) AS latest_credit_pull_month,
    max(seen) AS inferred_observation_month,
    max(seen) = DATE '2019-04-01' IS TRUE AS matches_policy,
    count(*) FILTER (issue_d > seen) AS issued_after_observation,
    count(*) FILTER (months_paid < 0) AS paid_before_issue,
    count(*) FILTER (owing AND due < seen) AS open_past_maturity
FROM loans, (SELECT greatest(max(last_pymnt_d), max(last_credit_pull_d)) AS seen FROM loans)
