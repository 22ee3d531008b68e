-- Quality check invalid_fees: one row with its issue count.
SELECT 'invalid_fees' AS check_name, CAST((SELECT count(*) FILTER (WHERE rental_fee <= 0 OR late_fee < 0) FROM rentals) AS BIGINT) AS issue_count,
       'Critical: rentals with a non-positive rental fee or a negative late fee' AS description
