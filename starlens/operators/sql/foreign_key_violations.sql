-- Quality check foreign_key_violations: one row with its issue count.
SELECT 'foreign_key_violations' AS check_name, CAST((SELECT (SELECT count(DISTINCT date_id) FROM rentals WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM dates WHERE date_id IS NOT NULL)) + (SELECT count(DISTINCT movie_id) FROM rentals WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL)) + (SELECT count(DISTINCT customer_id) FROM rentals WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) + (SELECT count(DISTINCT store_id) FROM rentals WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL))) AS BIGINT) AS issue_count,
       'Critical: fact keys with no matching dimension row' AS description
