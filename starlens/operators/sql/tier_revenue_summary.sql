-- Customers, renting customers and revenue per standardized loyalty tier.
WITH c AS (
    SELECT DISTINCT customer_id,
           coalesce(nullif(lower(regexp_replace(loyalty_tier, '^\s+|\s+$', '', 'g')), ''), 'unknown') AS tier
    FROM (SELECT DISTINCT * FROM customers)
), a AS (SELECT customer_id, count(*) AS n, sum(rental_fee + late_fee) AS amt FROM rentals GROUP BY customer_id),
g AS (
    SELECT tier, count(*) AS customers, count(a.n) AS active_customers, coalesce(sum(a.n), 0) AS rental_count,
           CAST(sum(a.amt) AS DECIMAL(18,2)) AS revenue
    FROM c LEFT JOIN a ON c.customer_id = a.customer_id GROUP BY tier
)
SELECT tier, customers, active_customers, rental_count, revenue,
       CASE WHEN active_customers > 0 THEN sign(revenue) * ((200 * abs(CAST(revenue * 100 AS HUGEINT)) + 100 * active_customers) // (200 * active_customers)) / 100.0 END
           AS revenue_per_active
FROM g
