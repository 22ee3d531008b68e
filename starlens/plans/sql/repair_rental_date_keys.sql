-- Rentals with the smallest calendar key of their rental day; days that the calendar lacks get new keys in order.
WITH known AS (SELECT full_date, min(date_id) AS k FROM dates WHERE full_date IS NOT NULL GROUP BY full_date),
lacking AS (
    SELECT DISTINCT CAST(rental_date AS DATE) AS full_date FROM rentals
    WHERE rental_date IS NOT NULL AND CAST(rental_date AS DATE) NOT IN (SELECT full_date FROM known)
),
keys AS (
    SELECT * FROM known
    UNION ALL
    SELECT full_date, (SELECT coalesce(max(date_id), 0) FROM dates) + row_number() OVER (ORDER BY full_date) FROM lacking
)
SELECT r.* REPLACE (coalesce(keys.k, r.date_id) AS date_id)
FROM rentals r LEFT JOIN keys ON CAST(r.rental_date AS DATE) = keys.full_date
