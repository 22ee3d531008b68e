-- Rentals still out on 2026-01-01 taken at least seven days earlier.
SELECT rental_id, customer_id, movie_id, store_id, rental_date,
       (epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(rental_date)) / 86400000000.0 AS days_out
FROM (SELECT DISTINCT * FROM rentals) r
WHERE return_date IS NULL AND rental_date IS NOT NULL AND rental_date <= TIMESTAMP '2025-12-25 00:00:00'
  AND rental_id NOT IN (SELECT rental_id FROM rentals WHERE return_date IS NOT NULL)
