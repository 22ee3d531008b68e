-- Rentals, revenue and late-fee revenue per store and rental day.
SELECT store_id, CAST(rental_date AS DATE) AS rental_day, count(*) AS rental_count,
       CAST(sum(rental_fee + late_fee) AS DECIMAL(18,2)) AS revenue, CAST(sum(late_fee) AS DECIMAL(18,2)) AS late_fee_revenue
FROM rentals WHERE store_id IS NOT NULL AND rental_date IS NOT NULL
GROUP BY store_id, CAST(rental_date AS DATE)
