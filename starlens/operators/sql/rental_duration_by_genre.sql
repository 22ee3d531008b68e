-- Hours out per genre for returned rentals: mean, lower median, maximum and share over 72 hours.
WITH x AS (
    SELECT m.genre, epoch_us(r.return_date) - epoch_us(r.rental_date) AS us
    FROM rentals r JOIN (SELECT DISTINCT movie_id, genre FROM movies) m ON r.movie_id = m.movie_id
    WHERE r.rental_date IS NOT NULL AND r.return_date IS NOT NULL AND r.return_date >= r.rental_date
),
o AS (SELECT genre, us, row_number() OVER (PARTITION BY genre ORDER BY us) AS pos, count(*) OVER (PARTITION BY genre) AS n FROM x)
SELECT genre, count(*) AS returned_count, avg(us) / 3600000000.0 AS avg_hours,
       min(us) FILTER (WHERE 2 * pos >= n) / 3600000000.0 AS median_hours, max(us) / 3600000000.0 AS max_hours,
       ((200 * 100 * count(*) FILTER (WHERE us > 72 * 3600000000) + count(*)) // (2 * count(*))) / 100.0 AS share_over_72h
FROM o GROUP BY genre
