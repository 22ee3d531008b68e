-- Per store, among returned rentals: late count and share, late-fee sum and mean (zeros included).
WITH g AS (
    SELECT s.store_id, s.store_name, s.city, count(*) AS total_returns,
           count(*) FILTER (WHERE r.late_fee > 0) AS late_returns,
           CAST(sum(r.late_fee) AS DECIMAL(18,2)) AS total_late_fees,
           CAST(sum(r.late_fee) * 100 AS HUGEINT) AS late_cents,
           count(r.late_fee) AS late_n
    FROM rentals r JOIN stores s ON r.store_id = s.store_id
    WHERE r.return_date IS NOT NULL
    GROUP BY s.store_id, s.store_name, s.city
)
SELECT store_id, store_name, city, total_returns, late_returns,
       ((200 * 100 * late_returns + total_returns) // (2 * total_returns)) / 100.0 AS late_return_percentage,
       total_late_fees,
       CASE WHEN late_n <> 0 THEN sign(late_cents) * ((200 * abs(late_cents) + 100 * late_n) // (200 * late_n)) / 100.0 END
           AS avg_late_fee
FROM g
ORDER BY late_return_percentage DESC, store_id
