-- Per store, rentals by standardized payment method.
WITH p AS (
    SELECT store_id, nullif(replace(lower(regexp_replace(payment_method, '^\s+|\s+$', '', 'g')), ' ', '_'), '') AS m
    FROM rentals WHERE store_id IS NOT NULL
)
SELECT store_id,
       count(*) FILTER (WHERE m = 'credit_card') AS credit_card, count(*) FILTER (WHERE m = 'debit_card') AS debit_card,
       count(*) FILTER (WHERE m = 'cash') AS cash, count(*) FILTER (WHERE m = 'gift_card') AS gift_card,
       count(*) FILTER (WHERE m = 'mobile_wallet') AS mobile_wallet,
       count(*) FILTER (WHERE m NOT IN ('credit_card', 'debit_card', 'cash', 'gift_card', 'mobile_wallet')) AS other,
       count(*) FILTER (WHERE m IS NULL) AS missing, count(*) AS total_rentals
FROM p GROUP BY store_id
