-- Per movie: most copies out at one instant (half-open periods, open rentals until 2026-01-01), when, and against copies owned.
WITH p AS (
    SELECT movie_id, rental_date AS s, coalesce(return_date, TIMESTAMP '2026-01-01 00:00:00') AS e
    FROM (SELECT DISTINCT * FROM rentals) WHERE movie_id IS NOT NULL AND rental_date IS NOT NULL
), q AS (SELECT * FROM p WHERE e > s),
ev AS (SELECT movie_id, t, sum(d) AS d FROM (SELECT movie_id, s AS t, 1 AS d FROM q UNION ALL SELECT movie_id, e, -1 FROM q) GROUP BY movie_id, t),
run AS (SELECT movie_id, t, sum(d) OVER (PARTITION BY movie_id ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS o FROM ev),
pk AS (SELECT movie_id, max(o) AS peak_out FROM run GROUP BY movie_id),
st AS (SELECT run.movie_id, pk.peak_out, min(t) AS peak_start FROM run JOIN pk ON run.movie_id = pk.movie_id AND run.o = pk.peak_out GROUP BY 1, 2)
SELECT m.movie_id, m.total_copies, CAST(coalesce(st.peak_out, 0) AS BIGINT) AS peak_out, st.peak_start,
       coalesce(st.peak_out, 0) > m.total_copies AS over_capacity
FROM movies m LEFT JOIN st ON m.movie_id = st.movie_id
WHERE m.movie_id IS NOT NULL
