-- Quality check rentals_before_join_date: one row with its issue count.
SELECT 'rentals_before_join_date' AS check_name, CAST((SELECT count(DISTINCT c.customer_id) FROM customers c JOIN rentals r ON r.customer_id = c.customer_id WHERE c.join_date IS NOT NULL AND r.rental_date < CAST(c.join_date AS TIMESTAMP)) AS BIGINT) AS issue_count,
       'Critical: customers whose first rental precedes their join date' AS description
