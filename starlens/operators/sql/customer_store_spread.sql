-- Per customer: stores used, rentals, main store and its share of the customer's rentals.
WITH c AS (
    SELECT customer_id, store_id, count(*) AS n FROM rentals
    WHERE customer_id IS NOT NULL AND store_id IS NOT NULL GROUP BY customer_id, store_id
), k AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, store_id) AS pos, sum(n) OVER (PARTITION BY customer_id) AS total,
                 count(*) OVER (PARTITION BY customer_id) AS stores FROM c)
SELECT customer_id, stores AS stores_used, total AS rental_count, store_id AS main_store_id,
       ((200 * 100 * n + total) // (2 * total)) / 100.0 AS main_store_share
FROM k WHERE pos = 1
