-- Totals per store with late-fee share and annualized rentals and revenue as of 2026-01-01.
WITH t AS (
    SELECT store_id, count(DISTINCT customer_id) AS unique_customers, count(*) AS n,
           sum(rental_fee + late_fee) AS amt, sum(late_fee) AS late
    FROM rentals GROUP BY store_id
),
b AS (
    SELECT r.store_id, count(DISTINCT m.genre) AS unique_genres_offered, count(DISTINCT m.movie_id) AS unique_movies_rented
    FROM (SELECT DISTINCT store_id, movie_id FROM rentals) r JOIN movies m ON r.movie_id = m.movie_id
    GROUP BY r.store_id
),
j AS (
    SELECT s.*, coalesce(t.unique_customers, 0) AS unique_customers, coalesce(t.n, 0) AS total_rentals,
           CAST(t.amt AS DECIMAL(18,2)) AS total_revenue, CAST(t.late AS DECIMAL(18,2)) AS late_fee_revenue,
           CAST(t.amt * 100 AS HUGEINT) AS amt_c, CAST(t.late * 100 AS HUGEINT) AS late_c,
           coalesce(b.unique_genres_offered, 0) AS unique_genres_offered, coalesce(b.unique_movies_rented, 0) AS unique_movies_rented,
           CAST(DATE '2026-01-01' - s.opened_date AS BIGINT) AS days_open
    FROM stores s LEFT JOIN t ON s.store_id = t.store_id LEFT JOIN b ON s.store_id = b.store_id
)
SELECT store_id, store_name, city AS store_city, state AS store_state, opened_date, unique_customers, total_rentals,
       total_revenue, late_fee_revenue, unique_genres_offered, unique_movies_rented,
       CASE WHEN total_rentals <> 0 THEN sign(amt_c) * ((200 * abs(amt_c) + 100 * total_rentals) // (200 * total_rentals)) / 100.0 END
           AS avg_transaction_value,
       CASE WHEN amt_c <> 0 THEN sign(late_c) * sign(amt_c) * ((200 * abs(late_c * 100) + abs(amt_c)) // (2 * abs(amt_c))) / 100.0 END
           AS late_fee_percentage,
       CASE WHEN days_open <> 0 THEN sign(days_open) * ((200 * 365 * total_rentals + abs(days_open)) // (2 * abs(days_open))) / 100.0 END
           AS annualized_rentals,
       CASE WHEN days_open <> 0 THEN sign(amt_c) * sign(days_open)
            * ((200 * 365 * abs(amt_c) + 100 * abs(days_open)) // (200 * abs(days_open))) / 100.0 END AS annualized_revenue
FROM j
