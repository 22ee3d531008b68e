-- The fifteen movies with most rentals per owned copy, every catalogue row considered.
WITH per_movie AS (
    SELECT movie_id, count(*) AS total_rentals, count(DISTINCT date_id) AS days_rented,
           CAST(sum(rental_fee + late_fee) AS DECIMAL(18,2)) AS total_revenue
    FROM rentals GROUP BY movie_id
), s AS (
    SELECT m.movie_id, m.title, m.genre, m.total_copies,
           coalesce(p.total_rentals, 0) AS total_rentals, coalesce(p.days_rented, 0) AS days_rented, p.total_revenue
    FROM movies m LEFT JOIN per_movie p ON m.movie_id = p.movie_id
)
SELECT movie_id, title, genre, total_copies, total_rentals, days_rented, total_revenue,
       CASE WHEN total_copies <> 0 THEN sign(total_copies)
            * ((200 * total_rentals + abs(total_copies)) // (2 * abs(total_copies))) / 100.0 END AS rentals_per_copy,
       ((200 * 100 * days_rented + 365) // (2 * 365)) / 100.0 AS yearly_utilization_pct,
       CASE WHEN total_copies <> 0 THEN sign(total_revenue) * sign(total_copies)
            * ((200 * abs(CAST(total_revenue * 100 AS HUGEINT)) + 100 * abs(total_copies)) // (200 * abs(total_copies))) / 100.0 END
           AS revenue_per_copy
FROM s
ORDER BY rentals_per_copy DESC NULLS LAST, movie_id NULLS LAST
LIMIT 15
