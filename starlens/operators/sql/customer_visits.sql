-- Visits per customer: distinct rentals more than 30 minutes after the previous one start a new visit.
WITH d AS (SELECT DISTINCT * FROM rentals WHERE customer_id IS NOT NULL AND rental_date IS NOT NULL),
f AS (
    SELECT *, CASE WHEN lag(rental_date) OVER (PARTITION BY customer_id ORDER BY rental_date) IS NULL
                     OR rental_date > lag(rental_date) OVER (PARTITION BY customer_id ORDER BY rental_date) + INTERVAL 30 MINUTE
                   THEN 1 ELSE 0 END AS new_visit
    FROM d
),
n AS (SELECT *, sum(new_visit) OVER (PARTITION BY customer_id ORDER BY rental_date, new_visit DESC ROWS UNBOUNDED PRECEDING) AS visit FROM f)
SELECT customer_id, min(rental_date) AS visit_start, max(rental_date) AS visit_end, count(*) AS rental_count,
       CAST(sum(rental_fee + late_fee) AS DECIMAL(18,2)) AS revenue
FROM n GROUP BY customer_id, visit
