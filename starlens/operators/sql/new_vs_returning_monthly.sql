-- Per month of rental: first-time and returning customers with the revenue of each group.
WITH r AS (SELECT * FROM rentals WHERE customer_id IS NOT NULL AND rental_date IS NOT NULL),
f AS (SELECT customer_id, min(rental_date) AS first_rental FROM r GROUP BY customer_id),
x AS (
    SELECT CAST(year(r.rental_date) AS INTEGER) AS year, CAST(month(r.rental_date) AS INTEGER) AS month, r.customer_id,
           r.rental_fee + r.late_fee AS amt,
           year(f.first_rental) = year(r.rental_date) AND month(f.first_rental) = month(r.rental_date) AS is_new
    FROM r JOIN f ON r.customer_id = f.customer_id
)
SELECT year, month, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) FILTER (WHERE is_new) AS new_customers,
       count(DISTINCT customer_id) - count(DISTINCT customer_id) FILTER (WHERE is_new) AS returning_customers,
       CAST(sum(amt) FILTER (WHERE is_new) AS DECIMAL(18,2)) AS new_revenue,
       CAST(sum(amt) FILTER (WHERE NOT is_new) AS DECIMAL(18,2)) AS returning_revenue
FROM x GROUP BY year, month
