-- needs: monthly_books
SELECT book_date, grade, count(*) AS loans, sum(out_prncp) AS outstanding_exposure,
    sum(if(late, out_prncp, 0)) AS delinquent_exposure,
    sum(if(bad, out_prncp, 0)) AS default_exposure,
    delinquent_exposure / outstanding_exposure AS delinquent_exposure_rate
FROM monthly_books WHERE owing GROUP BY book_date, grade
