-- Quality check rentals_with_null_dates: one row with its issue count.
SELECT 'rentals_with_null_dates' AS check_name, CAST((SELECT count(*) FILTER (WHERE date_id IS NULL OR rental_date IS NULL) FROM rentals) AS BIGINT) AS issue_count,
       'Critical: rentals missing a calendar key or a rental timestamp' AS description
