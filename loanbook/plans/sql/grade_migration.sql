-- needs: monthly_books, latest_book
SELECT *, loans / sum(loans) OVER (PARTITION BY from_grade) AS loan_share,
    opening_exposure / sum(opening_exposure) OVER (PARTITION BY from_grade) AS exposure_share
FROM (
    SELECT a.grade AS from_grade,
        CASE WHEN z.owing AND z.grade IS NOT NULL THEN 'open'
            WHEN z.charged_off THEN 'charged_off'
            WHEN z.repaid THEN 'repaid'
            ELSE 'other_exit' END AS outcome,
        if(z.owing, z.grade, NULL) AS to_grade,
        count(*) AS loans, sum(a.out_prncp) AS opening_exposure
    FROM monthly_books AS a JOIN latest_book AS z USING (id)
    WHERE a.book_date = DATE '2019-04-01' AND a.owing AND a.grade IS NOT NULL
    GROUP BY ALL
)
