-- Quality check movies_never_rented: one row with its issue count.
SELECT 'movies_never_rented' AS check_name, CAST((SELECT count(*) FROM movies m WHERE NOT EXISTS (SELECT 1 FROM rentals r WHERE r.movie_id = m.movie_id)) AS BIGINT) AS issue_count,
       'Info: catalogue rows that no rental refers to' AS description
