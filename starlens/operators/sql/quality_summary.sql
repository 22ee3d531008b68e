-- The seven default quality checks with pass or fail status, Critical first, then by issue count.
WITH checks AS (
    SELECT 'rentals_with_null_dates' AS check_name,
           (SELECT count(*) FILTER (WHERE date_id IS NULL OR rental_date IS NULL) FROM rentals) AS issue_count,
           'Critical: rentals missing a calendar key or a rental timestamp' AS description
    UNION ALL SELECT 'invalid_fees', (SELECT count(*) FILTER (WHERE rental_fee <= 0 OR late_fee < 0) FROM rentals),
           'Critical: rentals with a non-positive rental fee or a negative late fee'
    UNION ALL SELECT 'invalid_return_dates', (SELECT count(*) FILTER (WHERE return_date < rental_date) FROM rentals),
           'Critical: rentals returned before they were rented'
    UNION ALL SELECT 'orphaned_movie_ids_in_rentals',
           (SELECT count(DISTINCT movie_id) FROM rentals WHERE movie_id IS NOT NULL
              AND movie_id NOT IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL)),
           'Critical: movie keys in rentals with no catalogue row'
    UNION ALL SELECT 'orphaned_customer_ids_in_rentals',
           (SELECT count(DISTINCT customer_id) FROM rentals WHERE customer_id IS NOT NULL
              AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)),
           'Critical: customer keys in rentals with no customer row'
    UNION ALL SELECT 'movies_never_rented',
           (SELECT count(*) FROM movies m WHERE NOT EXISTS (SELECT 1 FROM rentals r WHERE r.movie_id = m.movie_id)),
           'Info: catalogue rows that no rental refers to'
    UNION ALL SELECT 'rentals_before_join_date',
           (SELECT count(DISTINCT c.customer_id) FROM customers c JOIN rentals r ON r.customer_id = c.customer_id
             WHERE c.join_date IS NOT NULL AND r.rental_date < CAST(c.join_date AS TIMESTAMP)),
           'Critical: customers whose first rental precedes their join date'
)
SELECT check_name, CAST(issue_count AS BIGINT) AS issue_count,
       CASE WHEN issue_count = 0 THEN '✅ PASS' ELSE '❌ FAIL' END AS status, description
FROM checks
ORDER BY CASE WHEN description LIKE 'Critical%' THEN 1 WHEN description LIKE 'Warning%' THEN 2 ELSE 3 END,
         issue_count DESC, check_name
