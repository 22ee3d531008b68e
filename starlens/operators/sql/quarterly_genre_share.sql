-- Per quarter and genre: rentals, revenue, mean value and share of the quarter's rental count.
WITH g AS (
    SELECT d.year, d.quarter, m.genre, count(*) AS rental_count,
           CAST(sum(r.rental_fee + r.late_fee) AS DECIMAL(18,2)) AS quarterly_revenue,
           CAST(sum(r.rental_fee + r.late_fee) * 100 AS HUGEINT) AS amt_cents,
           count(r.rental_fee + r.late_fee) AS amt_n
    FROM rentals r
    JOIN dates d ON r.date_id = d.date_id
    JOIN (SELECT DISTINCT movie_id, genre FROM movies) m ON r.movie_id = m.movie_id
    GROUP BY d.year, d.quarter, m.genre
), w AS (SELECT *, sum(rental_count) OVER (PARTITION BY year, quarter) AS quarter_count FROM g)
SELECT year, quarter, genre, rental_count, quarterly_revenue,
       CASE WHEN amt_n <> 0 THEN sign(amt_cents) * ((200 * abs(amt_cents) + 100 * amt_n) // (200 * amt_n)) / 100.0 END
           AS avg_rental_value,
       ((200 * 100 * rental_count + quarter_count) // (2 * quarter_count)) / 100.0 AS genre_share_percentage
FROM w
ORDER BY year DESC NULLS LAST, quarter NULLS FIRST, quarterly_revenue DESC NULLS LAST, genre
