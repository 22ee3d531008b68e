-- The three most-rented catalogue movies within each store.
WITH c AS (
    SELECT r.store_id, r.movie_id, count(*) AS rental_count
    FROM rentals r
    WHERE r.store_id IN (SELECT store_id FROM stores) AND r.movie_id IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL)
    GROUP BY r.store_id, r.movie_id
), k AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY rental_count DESC, movie_id) AS movie_rank FROM c),
t AS (SELECT movie_id, min(title) AS title FROM movies WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT k.store_id, CAST(k.movie_rank AS INTEGER) AS movie_rank, k.movie_id, t.title, k.rental_count
FROM k JOIN t ON k.movie_id = t.movie_id WHERE k.movie_rank <= 3
