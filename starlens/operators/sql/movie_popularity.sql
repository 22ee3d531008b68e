-- Demand per catalogue row as of 2026-01-01, with an age label.
WITH p AS (
    SELECT movie_id, count(*) AS n, count(DISTINCT customer_id) AS unique_customers,
           count(DISTINCT store_id) AS stores_available_in, sum(rental_fee + late_fee) AS amt,
           min(rental_date) AS first_rental_date, max(rental_date) AS last_rental_date,
           count(*) FILTER (WHERE late_fee > 0) AS late_n
    FROM rentals GROUP BY movie_id
),
j AS (
    SELECT m.*, coalesce(p.n, 0) AS total_rentals, coalesce(p.unique_customers, 0) AS unique_customers,
           coalesce(p.stores_available_in, 0) AS stores_available_in, CAST(p.amt AS DECIMAL(18,2)) AS total_revenue_generated,
           CAST(p.amt * 100 AS HUGEINT) AS amt_c, p.first_rental_date, p.last_rental_date, coalesce(p.late_n, 0) AS late_returns_count,
           epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(p.first_rental_date) AS age_us
    FROM movies m LEFT JOIN p ON m.movie_id = p.movie_id
)
SELECT movie_id, title, genre, release_year, rating, daily_rental_rate, total_copies, total_rentals, unique_customers,
       stores_available_in, total_revenue_generated, first_rental_date, last_rental_date, late_returns_count,
       CASE WHEN total_copies <> 0 THEN sign(total_copies) * ((200 * total_rentals + abs(total_copies)) // (2 * abs(total_copies))) / 100.0 END
           AS rentals_per_copy,
       CASE WHEN total_rentals <> 0 THEN sign(amt_c) * ((200 * abs(amt_c) + 100 * total_rentals) // (200 * total_rentals)) / 100.0 END
           AS avg_revenue_per_rental,
       CASE WHEN first_rental_date IS NULL THEN 'Never Rented'
            ELSE CAST(CAST(sign(age_us) * ((200 * abs(CAST(age_us AS HUGEINT)) + 86400000000) // (2 * 86400000000)) AS DECIMAL(20,0)) / 100 AS DECIMAL(20,2)) || ' days' END
           AS days_since_first_rental,
       CASE WHEN total_rentals <> 0 THEN ((200 * 100 * late_returns_count + total_rentals) // (2 * total_rentals)) / 100.0 END
           AS late_return_rate
FROM j
ORDER BY total_rentals DESC, movie_id NULLS LAST
