-- Rentals whose calendar key names another day than their rental timestamp.
SELECT r.rental_id, r.date_id, CAST(r.rental_date AS DATE) AS rental_day, d.full_date AS calendar_day,
       CAST(d.full_date - CAST(r.rental_date AS DATE) AS INTEGER) AS day_offset
FROM (SELECT DISTINCT * FROM rentals WHERE rental_date IS NOT NULL) r
JOIN dates d ON r.date_id = d.date_id
WHERE d.full_date IS NOT NULL AND d.full_date <> CAST(r.rental_date AS DATE)
