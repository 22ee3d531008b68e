-- Customers with names, email and town erased where the last rental and the join date lie before 2024.
WITH seen AS (
    SELECT customer_id, max(day) AS last FROM (
        SELECT customer_id, CAST(rental_date AS DATE) AS day FROM rentals UNION ALL SELECT customer_id, join_date FROM customers
    ) GROUP BY customer_id
)
SELECT c.customer_id, CASE WHEN gone THEN 'Erased' ELSE first_name END AS first_name,
       CASE WHEN NOT gone THEN last_name END AS last_name, CASE WHEN NOT gone THEN email END AS email, CASE WHEN NOT gone THEN city END AS city,
       state, join_date, loyalty_tier, gone AS erased
FROM customers c JOIN (SELECT customer_id, coalesce(last < DATE '2024-01-01', false) AS gone FROM seen) s ON c.customer_id = s.customer_id
