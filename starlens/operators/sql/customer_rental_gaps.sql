-- Per customer: rentals, first and last rental, mean and longest gap in days between consecutive rentals.
WITH d AS (SELECT DISTINCT * FROM rentals WHERE customer_id IS NOT NULL AND rental_date IS NOT NULL),
g AS (
    SELECT customer_id, rental_date,
           (epoch_us(rental_date) - epoch_us(lag(rental_date) OVER (PARTITION BY customer_id ORDER BY rental_date))) / 86400000000.0 AS gap
    FROM d
)
SELECT customer_id, count(*) AS rental_count, min(rental_date) AS first_rental, max(rental_date) AS last_rental,
       CASE WHEN count(*) > 1 THEN (epoch_us(max(rental_date)) - epoch_us(min(rental_date))) / 86400000000.0 / (count(*) - 1) END AS mean_gap_days,
       CASE WHEN count(*) > 1 THEN max(gap) END AS max_gap_days
FROM g GROUP BY customer_id
