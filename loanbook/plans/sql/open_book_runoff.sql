-- Every loan is paid down on its own, one instalment after another.
-- needs: loans
WITH RECURSIVE contracts AS (
    SELECT grade, out_prncp, if(int_rate BETWEEN 0 AND 100, int_rate / 1200, 0) AS rate,
        if(due IS NULL, 1, greatest(1, term - greatest(age, 0))) AS months_left,
        out_prncp * if(rate = 0, 1 / months_left, rate / (1 - pow(1 + rate, -months_left)))
            AS instalment
    FROM loans WHERE owing
), payments AS (
    SELECT grade, rate, months_left, instalment, 1 AS place, out_prncp AS balance FROM contracts
    UNION ALL
    SELECT grade, rate, months_left, instalment, place + 1, balance * (1 + rate) - instalment
    FROM payments WHERE place < months_left
)
SELECT grade, (DATE '2019-04-01' + to_months(place))::DATE AS month_start, count(*) AS loans,
    sum(balance) AS opening_balance, sum(instalment - balance * rate) AS principal_due,
    sum(balance * rate) AS interest_due
FROM payments
GROUP BY ALL
