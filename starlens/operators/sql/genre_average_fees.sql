-- Per genre: rentals, mean rental fee, mean late fee, mean amount and revenue.
WITH g AS (
    SELECT m.genre, count(*) AS rental_count,
           CAST(sum(r.rental_fee) * 100 AS HUGEINT) AS fee_cents, count(r.rental_fee) AS fee_n,
           CAST(sum(r.late_fee) * 100 AS HUGEINT) AS late_cents, count(r.late_fee) AS late_n,
           CAST(sum(r.rental_fee + r.late_fee) * 100 AS HUGEINT) AS amt_cents, count(r.rental_fee + r.late_fee) AS amt_n,
           CAST(sum(r.rental_fee + r.late_fee) AS DECIMAL(18,2)) AS total_revenue
    FROM rentals r JOIN (SELECT DISTINCT movie_id, genre FROM movies) m ON r.movie_id = m.movie_id
    GROUP BY m.genre
)
SELECT genre, rental_count,
       CASE WHEN fee_n <> 0 THEN sign(fee_cents) * ((200 * abs(fee_cents) + 100 * fee_n) // (200 * fee_n)) / 100.0 END AS avg_rental_fee,
       CASE WHEN late_n <> 0 THEN sign(late_cents) * ((200 * abs(late_cents) + 100 * late_n) // (200 * late_n)) / 100.0 END AS avg_late_fee,
       CASE WHEN amt_n <> 0 THEN sign(amt_cents) * ((200 * abs(amt_cents) + 100 * amt_n) // (200 * amt_n)) / 100.0 END AS avg_total_fee,
       total_revenue
FROM g
ORDER BY total_revenue DESC NULLS LAST, genre
