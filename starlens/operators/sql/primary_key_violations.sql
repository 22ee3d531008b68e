-- Quality check primary_key_violations: one row with its issue count.
SELECT 'primary_key_violations' AS check_name, CAST((SELECT sum(v) FROM (SELECT count(*) FILTER (WHERE k IS NOT NULL AND n > 1) + coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS v FROM (SELECT date_id AS k, count(*) AS n FROM dates GROUP BY 1) UNION ALL SELECT count(*) FILTER (WHERE k IS NOT NULL AND n > 1) + coalesce(sum(n) FILTER (WHERE k IS NULL), 0) FROM (SELECT movie_id AS k, count(*) AS n FROM movies GROUP BY 1) UNION ALL SELECT count(*) FILTER (WHERE k IS NOT NULL AND n > 1) + coalesce(sum(n) FILTER (WHERE k IS NULL), 0) FROM (SELECT customer_id AS k, count(*) AS n FROM customers GROUP BY 1) UNION ALL SELECT count(*) FILTER (WHERE k IS NOT NULL AND n > 1) + coalesce(sum(n) FILTER (WHERE k IS NULL), 0) FROM (SELECT store_id AS k, count(*) AS n FROM stores GROUP BY 1) UNION ALL SELECT count(*) FILTER (WHERE k IS NOT NULL AND n > 1) + coalesce(sum(n) FILTER (WHERE k IS NULL), 0) FROM (SELECT rental_id AS k, count(*) AS n FROM rentals GROUP BY 1))) AS BIGINT) AS issue_count,
       'Critical: repeated or missing primary key values in the star tables' AS description
