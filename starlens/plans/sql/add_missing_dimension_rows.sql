-- Keys that rentals use and their dimension lacks, with the number of rentals and the first of them.
SELECT 'movies' AS table_name, movie_id AS missing_key, count(*) AS rental_count, min(rental_date) AS first_rental
FROM rentals r WHERE movie_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM movies d WHERE d.movie_id = r.movie_id) GROUP BY movie_id
UNION ALL
SELECT 'customers', customer_id, count(*), min(rental_date)
FROM rentals r WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers d WHERE d.customer_id = r.customer_id) GROUP BY customer_id
UNION ALL
SELECT 'stores', store_id, count(*), min(rental_date)
FROM rentals r WHERE store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stores d WHERE d.store_id = r.store_id) GROUP BY store_id
