-- Titles shared by several movie keys once case, spacing and Unicode form are ignored.
WITH k AS (
    SELECT movie_id, lower(regexp_replace(regexp_replace(nfc_normalize(title), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS title_key
    FROM movies WHERE movie_id IS NOT NULL AND title IS NOT NULL
)
SELECT title_key, count(DISTINCT movie_id) AS movie_count, list_sort(list(DISTINCT movie_id)) AS movie_ids
FROM k GROUP BY title_key HAVING count(DISTINCT movie_id) >= 2
