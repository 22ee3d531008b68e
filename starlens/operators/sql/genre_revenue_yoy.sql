-- Revenue per genre and year with the previous year's revenue and growth.
WITH g AS (
    SELECT m.genre, d.year, CAST(sum(r.rental_fee + r.late_fee) AS DECIMAL(18,2)) AS revenue
    FROM rentals r JOIN (SELECT DISTINCT movie_id, genre FROM movies) m ON r.movie_id = m.movie_id JOIN dates d ON r.date_id = d.date_id
    WHERE d.year IS NOT NULL GROUP BY m.genre, d.year
), j AS (
    SELECT a.genre, a.year, a.revenue, b.revenue AS prev_revenue,
           CAST((a.revenue - b.revenue) * 10000 AS HUGEINT) AS num, CAST(b.revenue * 100 AS HUGEINT) AS den
    FROM g a LEFT JOIN g b ON a.genre IS NOT DISTINCT FROM b.genre AND b.year = a.year - 1
)
SELECT genre, year, revenue, prev_revenue,
       CASE WHEN den <> 0 THEN sign(num) * sign(den) * ((200 * abs(num) + abs(den)) // (2 * abs(den))) / 100.0 END AS growth_pct
FROM j
