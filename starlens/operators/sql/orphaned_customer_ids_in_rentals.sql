-- Quality check orphaned_customer_ids_in_rentals: one row with its issue count.
SELECT 'orphaned_customer_ids_in_rentals' AS check_name, CAST((SELECT count(DISTINCT customer_id) FROM rentals WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS BIGINT) AS issue_count,
       'Critical: customer keys in rentals with no customer row' AS description
