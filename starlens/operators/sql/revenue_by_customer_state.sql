-- Rentals, renting customers and revenue by the customer's home state.
WITH c AS (SELECT DISTINCT * FROM customers),
g AS (
    SELECT c.state, count(DISTINCT r.customer_id) AS customers_renting, count(*) AS rental_count,
           CAST(sum(r.rental_fee + r.late_fee) AS DECIMAL(18,2)) AS revenue
    FROM rentals r JOIN c ON r.customer_id = c.customer_id GROUP BY c.state
)
SELECT state, customers_renting, rental_count, revenue,
       sign(revenue) * ((200 * abs(CAST(revenue * 100 AS HUGEINT)) + 100 * customers_renting) // (200 * customers_renting)) / 100.0
           AS revenue_per_customer
FROM g
