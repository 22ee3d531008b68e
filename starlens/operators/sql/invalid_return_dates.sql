-- Quality check invalid_return_dates: one row with its issue count.
SELECT 'invalid_return_dates' AS check_name, CAST((SELECT count(*) FILTER (WHERE return_date < rental_date) FROM rentals) AS BIGINT) AS issue_count,
       'Critical: rentals returned before they were rented' AS description
