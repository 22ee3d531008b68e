-- Rentals and revenue by genre, year and month with subtotals per genre and year, per genre and overall.
SELECT CAST(CASE grouping(m.genre, d.year, d.month) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       m.genre, d.year, d.month, count(*) AS rental_count,
       CAST(sum(r.rental_fee + r.late_fee) AS DECIMAL(18,2)) AS total_revenue
FROM rentals r JOIN (SELECT DISTINCT movie_id, genre FROM movies) m ON r.movie_id = m.movie_id JOIN dates d ON r.date_id = d.date_id
GROUP BY ROLLUP (m.genre, d.year, d.month)
