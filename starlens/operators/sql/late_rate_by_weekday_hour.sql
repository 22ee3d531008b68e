-- Share of rentals with a late fee by ISO weekday and hour of the rental.
SELECT CAST(isodow(rental_date) AS INTEGER) AS weekday, CAST(hour(rental_date) AS INTEGER) AS hour, count(*) AS rental_count,
       count(*) FILTER (WHERE late_fee > 0) AS late_count,
       ((200 * 100 * count(*) FILTER (WHERE late_fee > 0) + count(*)) // (2 * count(*))) / 100.0 AS late_pct
FROM rentals WHERE rental_date IS NOT NULL AND late_fee IS NOT NULL
GROUP BY 1, 2
