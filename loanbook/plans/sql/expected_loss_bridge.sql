-- needs: monthly_books, latest_book, scored_records
WITH books AS (
    SELECT book.id, side, book.grade, book.loan_status, book.charged_off, book.repaid,
        scenario.scenario_key, score.out_prncp, score.el, score.el IS NOT NULL AS scored
    FROM stress_scenarios AS scenario
    JOIN (
        SELECT *, 'opening' AS side FROM monthly_books WHERE book_date = DATE '2019-04-01'
        UNION ALL BY NAME
        SELECT *, 'closing' AS side FROM latest_book
    ) AS book ON true
    LEFT JOIN scored_records AS score
        ON score.scenario_key = scenario.scenario_key
        AND score.source_pos IS NOT DISTINCT FROM book.source_pos
        AND score.update_id IS NOT DISTINCT FROM book.update_id
)
SELECT scenario_key,
    CASE WHEN a.scored IS NOT TRUE THEN 'entered'
        WHEN z.charged_off THEN 'charged_off'
        WHEN z.repaid THEN 'repaid'
        WHEN NOT z.scored THEN 'other_exit'
        WHEN z.loan_status = 'Default' AND a.loan_status <> 'Default' THEN 'defaulted'
        WHEN a.loan_status = 'Default' AND z.loan_status <> 'Default' THEN 'cured'
        WHEN a.grade <> z.grade THEN 'regraded'
        ELSE 'stayed' END AS movement,
    count(*) AS loans,
    ifnull(sum(a.out_prncp), 0) AS opening_exposure,
    ifnull(sum(z.out_prncp), 0) AS closing_exposure,
    ifnull(sum(a.el), 0) AS opening_expected_loss, ifnull(sum(z.el), 0) AS closing_expected_loss
FROM (SELECT * FROM books WHERE side = 'closing') AS z
LEFT JOIN (SELECT * FROM books WHERE side = 'opening') AS a USING (id, scenario_key)
WHERE a.scored OR z.scored
GROUP BY ALL
