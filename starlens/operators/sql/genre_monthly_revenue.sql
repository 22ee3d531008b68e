-- Per genre and calendar month: count, fee sums, revenue and mean amount.
WITH g AS (
    SELECT m.genre, d.year, d.month, count(*) AS rental_count,
           CAST(sum(r.rental_fee) AS DECIMAL(18,2)) AS rental_revenue,
           CAST(sum(r.late_fee) AS DECIMAL(18,2)) AS late_fee_revenue,
           CAST(sum(r.rental_fee + r.late_fee) AS DECIMAL(18,2)) AS total_revenue,
           CAST(sum(r.rental_fee + r.late_fee) * 100 AS HUGEINT) AS amt_cents,
           count(r.rental_fee + r.late_fee) AS amt_n
    FROM rentals r
    JOIN (SELECT DISTINCT movie_id, genre FROM movies) m ON r.movie_id = m.movie_id
    JOIN dates d ON r.date_id = d.date_id
    GROUP BY m.genre, d.year, d.month
)
SELECT genre, year, month, rental_count, rental_revenue, late_fee_revenue, total_revenue,
       CASE WHEN amt_n <> 0 THEN sign(amt_cents) * ((200 * abs(amt_cents) + 100 * amt_n) // (200 * amt_n)) / 100.0 END
           AS avg_transaction_value
FROM g
ORDER BY year DESC NULLS LAST, month DESC NULLS LAST, total_revenue DESC NULLS LAST, genre
