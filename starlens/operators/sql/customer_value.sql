-- Lifetime value, breadth and recency for every customer as of 2026-01-01.
WITH c AS (SELECT DISTINCT * FROM customers),
t AS (
    SELECT customer_id, count(*) AS n, sum(rental_fee + late_fee) AS amt, count(rental_fee + late_fee) AS amt_n,
           sum(late_fee) AS late, min(rental_date) AS first_rental_date, max(rental_date) AS last_rental_date
    FROM rentals GROUP BY customer_id
),
g AS (
    SELECT r.customer_id, count(DISTINCT m.genre) AS genres_rented
    FROM (SELECT DISTINCT customer_id, movie_id FROM rentals) r JOIN movies m ON r.movie_id = m.movie_id
    GROUP BY r.customer_id
),
s AS (
    SELECT r.customer_id, count(DISTINCT r.store_id) AS stores_used
    FROM rentals r WHERE r.store_id IN (SELECT store_id FROM stores)
    GROUP BY r.customer_id
)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.city, c.state, c.join_date, c.loyalty_tier,
       coalesce(t.n, 0) AS total_rentals, CAST(t.amt AS DECIMAL(18,2)) AS lifetime_value,
       coalesce(g.genres_rented, 0) AS genres_rented, coalesce(s.stores_used, 0) AS stores_used,
       t.first_rental_date, t.last_rental_date,
       (epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(t.last_rental_date)) / 86400000000.0 AS days_since_last_rental,
       CASE WHEN t.amt_n > 0 THEN sign(t.amt) * ((200 * abs(CAST(t.amt * 100 AS HUGEINT)) + 100 * t.amt_n) // (200 * t.amt_n)) / 100.0 END
           AS avg_transaction_value,
       CAST(t.late AS DECIMAL(18,2)) AS total_late_fees_paid
FROM c
LEFT JOIN t ON c.customer_id = t.customer_id
LEFT JOIN g ON c.customer_id = g.customer_id
LEFT JOIN s ON c.customer_id = s.customer_id
