-- Quality check missing_dates_in_dimension: one row with its issue count.
SELECT 'missing_dates_in_dimension' AS check_name, CAST((SELECT count(DISTINCT CAST(rental_date AS DATE)) FROM rentals WHERE rental_date IS NOT NULL AND CAST(rental_date AS DATE) NOT IN (SELECT full_date FROM dates WHERE full_date IS NOT NULL)) AS BIGINT) AS issue_count,
       'Critical: rental days absent from the calendar' AS description
