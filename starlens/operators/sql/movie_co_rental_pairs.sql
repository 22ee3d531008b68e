-- Movie pairs rented by at least five of the same customers, with Jaccard similarity.
WITH p AS (SELECT DISTINCT customer_id, movie_id FROM rentals WHERE customer_id IS NOT NULL AND movie_id IS NOT NULL),
c AS (SELECT movie_id, count(*) AS n FROM p GROUP BY movie_id),
s AS (
    SELECT a.movie_id AS movie_id_a, b.movie_id AS movie_id_b, count(*) AS shared_customers
    FROM p a JOIN p b ON a.customer_id = b.customer_id AND a.movie_id < b.movie_id
    GROUP BY 1, 2 HAVING count(*) >= 5
)
SELECT s.movie_id_a, s.movie_id_b, s.shared_customers, ca.n AS customers_a, cb.n AS customers_b,
       s.shared_customers / (ca.n + cb.n - s.shared_customers) AS jaccard
FROM s JOIN c ca ON s.movie_id_a = ca.movie_id JOIN c cb ON s.movie_id_b = cb.movie_id
