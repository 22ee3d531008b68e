-- Customers sharing an email once case, surrounding white space and Unicode form are ignored.
WITH k AS (
    SELECT DISTINCT customer_id, nullif(lower(regexp_replace(nfc_normalize(email), '^\s+|\s+$', '', 'g')), '') AS email_key
    FROM customers
)
SELECT email_key, count(DISTINCT customer_id) AS customer_count, list_sort(list(DISTINCT customer_id)) AS customer_ids
FROM k WHERE email_key IS NOT NULL
GROUP BY email_key HAVING count(DISTINCT customer_id) >= 2
