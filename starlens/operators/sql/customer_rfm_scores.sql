-- Recency, frequency and monetary value per renting customer with 1 to 5 scores as of 2026-01-01.
WITH k AS (SELECT DISTINCT customer_id FROM customers),
a AS (
    SELECT r.customer_id, max(r.rental_date) AS last_rental, count(*) AS frequency,
           CAST(coalesce(sum(r.rental_fee + r.late_fee), 0) AS DECIMAL(18,2)) AS monetary
    FROM rentals r JOIN k ON r.customer_id = k.customer_id GROUP BY r.customer_id
),
b AS (
    SELECT customer_id, CAST(DATE '2026-01-01' - CAST(last_rental AS DATE) AS INTEGER) AS recency_days, frequency, monetary
    FROM a WHERE last_rental IS NOT NULL
),
p AS (
    SELECT *, row_number() OVER (ORDER BY recency_days DESC, customer_id) AS pr,
           row_number() OVER (ORDER BY frequency, customer_id) AS pf,
           row_number() OVER (ORDER BY monetary, customer_id) AS pm, count(*) OVER () AS n
    FROM b
)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(floor(5 * (pr - 1) / n) + 1 AS INTEGER) AS r_score,
       CAST(floor(5 * (pf - 1) / n) + 1 AS INTEGER) AS f_score,
       CAST(floor(5 * (pm - 1) / n) + 1 AS INTEGER) AS m_score
FROM p
