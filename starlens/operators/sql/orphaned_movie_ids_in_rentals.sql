-- Quality check orphaned_movie_ids_in_rentals: one row with its issue count.
SELECT 'orphaned_movie_ids_in_rentals' AS check_name, CAST((SELECT count(DISTINCT movie_id) FROM rentals WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL)) AS BIGINT) AS issue_count,
       'Critical: movie keys in rentals with no catalogue row' AS description
