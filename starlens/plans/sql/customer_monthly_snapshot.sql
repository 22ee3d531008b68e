-- Rentals and revenue of each renting customer by month up to 2025-12, idle months included.
WITH r AS (
    SELECT customer_id, CAST(date_trunc('month', rental_date) AS DATE) AS month, rental_fee + late_fee AS amount
    FROM rentals WHERE customer_id IS NOT NULL AND rental_date < TIMESTAMP '2026-01-01'
),
grid AS (
    SELECT customer_id, CAST(unnest(generate_series(min(month), DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
    FROM r GROUP BY customer_id
),
g AS (
    SELECT grid.customer_id, grid.month, count(r.customer_id) AS n, sum(r.amount) AS s
    FROM grid LEFT JOIN r USING (customer_id, month) GROUP BY ALL
)
SELECT customer_id, month, n AS rental_count, CAST(s AS DECIMAL(18,2)) AS revenue,
       CAST(sum(n) OVER w AS BIGINT) AS rentals_to_date, CAST(sum(s) OVER w AS DECIMAL(18,2)) AS revenue_to_date,
       CAST(date_diff('month', max(CASE WHEN n > 0 THEN month END) OVER w, month) AS INT) AS months_since_last_rental
FROM g WINDOW w AS (PARTITION BY customer_id ORDER BY month)
