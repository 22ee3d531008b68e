-- Per customer: fractional days from joining to first rental and whether that is within 90 days.
WITH c AS (SELECT DISTINCT * FROM customers),
f AS (SELECT customer_id, min(rental_date) AS first_rental_date FROM rentals GROUP BY customer_id),
j AS (
    SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.join_date, f.first_rental_date,
           (epoch_us(f.first_rental_date) - epoch_us(CAST(c.join_date AS TIMESTAMP))) / 86400000000.0 AS days_to_first_rental
    FROM c LEFT JOIN f ON c.customer_id = f.customer_id
)
SELECT customer_id, customer_name, join_date, first_rental_date,
       CASE WHEN first_rental_date IS NULL THEN 'No rentals yet'
            WHEN days_to_first_rental <= 90 THEN 'Retained (rented within 90 days)'
            ELSE 'Not retained (first rental after 90 days)' END AS retention_status,
       days_to_first_rental
FROM j
ORDER BY days_to_first_rental NULLS FIRST, customer_id
