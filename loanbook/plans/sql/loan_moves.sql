-- Each open loan's status on the first of a month and on the first of the next.
-- needs: monthly_books
SELECT here.book_date AS month_start, here.grade, here.out_prncp,
    here.loan_status AS from_status, later.loan_status AS to_status
FROM monthly_books AS here
JOIN monthly_books AS later
    ON later.id = here.id AND later.book_date = here.book_date + INTERVAL 1 MONTH
WHERE here.owing
