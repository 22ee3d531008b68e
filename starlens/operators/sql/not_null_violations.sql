-- Quality check not_null_violations: one row with its issue count.
SELECT 'not_null_violations' AS check_name, CAST((SELECT (SELECT count(*) FILTER (WHERE full_date IS NULL) FROM dates) + (SELECT count(*) FILTER (WHERE title IS NULL) FROM movies) + (SELECT count(*) FILTER (WHERE first_name IS NULL) + count(*) FILTER (WHERE last_name IS NULL) FROM customers) + (SELECT count(*) FILTER (WHERE store_name IS NULL) FROM stores)) AS BIGINT) AS issue_count,
       'Critical: NULL values in required columns' AS description
