-- Store days far from the mean of the same weekday in the eight weeks before.
WITH known AS (
    SELECT store_id, CAST(rental_date AS DATE) AS d FROM rentals
    WHERE store_id IS NOT NULL AND rental_date < TIMESTAMP '2026-01-01'
), days AS (
    SELECT s.store_id, CAST(g.d AS DATE) AS d, (SELECT count(*) FROM known k WHERE k.store_id = s.store_id AND k.d = CAST(g.d AS DATE)) AS n, s.first
    FROM (SELECT store_id, min(d) AS first FROM known GROUP BY store_id) s,
         generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY) g(d)
    WHERE g.d >= s.first
), judged AS (
    SELECT a.store_id, a.d, a.n, avg(b.n) AS expected
    FROM days a JOIN days b ON a.store_id = b.store_id AND (a.d - b.d) BETWEEN 7 AND 56 AND (a.d - b.d) % 7 = 0
    WHERE a.d - 56 >= a.first
    GROUP BY a.store_id, a.d, a.n
)
SELECT store_id, d AS rental_day, n AS rental_count, expected AS expected_count, (n - expected) / sqrt(expected + 1) AS score
FROM judged WHERE abs((n - expected) / sqrt(expected + 1)) >= 4
