-- Stores ranked by revenue within each calendar month, dense ranks.
WITH g AS (
    SELECT d.year, d.month, r.store_id, CAST(sum(r.rental_fee + r.late_fee) AS DECIMAL(18,2)) AS revenue
    FROM rentals r JOIN stores s ON r.store_id = s.store_id JOIN dates d ON r.date_id = d.date_id
    WHERE d.year IS NOT NULL AND d.month IS NOT NULL GROUP BY d.year, d.month, r.store_id
)
SELECT year, month, store_id, revenue,
       CAST(dense_rank() OVER (PARTITION BY year, month ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM g
