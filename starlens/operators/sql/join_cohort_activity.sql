-- Activity of join-month cohorts by months since joining.
WITH c AS (SELECT DISTINCT customer_id, join_date FROM customers WHERE join_date IS NOT NULL),
s AS (SELECT date_trunc('month', join_date) AS cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
r AS (
    SELECT date_trunc('month', c.join_date) AS cohort_month,
           (year(x.rental_date) * 12 + month(x.rental_date)) - (year(c.join_date) * 12 + month(c.join_date)) AS months_since_join,
           x.customer_id, x.rental_fee + x.late_fee AS amt
    FROM rentals x JOIN c ON x.customer_id = c.customer_id WHERE x.rental_date IS NOT NULL
)
SELECT CAST(r.cohort_month AS DATE) AS cohort_month, CAST(months_since_join AS INTEGER) AS months_since_join, s.cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(*) AS rental_count, CAST(sum(amt) AS DECIMAL(18,2)) AS revenue
FROM r JOIN s ON r.cohort_month = s.cohort_month
GROUP BY r.cohort_month, months_since_join, s.cohort_size
