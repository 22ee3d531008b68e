-- One row per group of customers with the same email, with the first known value of each attribute.
WITH c AS (
    SELECT *, nullif(lower(nfc_normalize(trim(email, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))), '') AS address
    FROM (SELECT DISTINCT * FROM customers)
),
a AS (
    SELECT min(customer_id) AS customer_id,
           arg_min(first_name, customer_id) FILTER (WHERE first_name IS NOT NULL) AS first_name,
           arg_min(last_name, customer_id) FILTER (WHERE last_name IS NOT NULL) AS last_name,
           arg_min(email, customer_id) FILTER (WHERE email IS NOT NULL) AS email,
           arg_min(city, customer_id) FILTER (WHERE city IS NOT NULL) AS city,
           arg_min(state, customer_id) FILTER (WHERE state IS NOT NULL) AS state,
           min(join_date) AS join_date,
           arg_min(loyalty_tier, customer_id) FILTER (WHERE loyalty_tier IS NOT NULL) AS loyalty_tier,
           list_sort(list(customer_id))[2:] AS merged_ids
    FROM c GROUP BY address, CASE WHEN address IS NULL THEN customer_id END
)
SELECT a.*, (SELECT count(*) FROM rentals r WHERE list_contains(a.merged_ids, r.customer_id)) AS rentals_moved FROM a
