-- Monthly revenue, running total, share of the total and change against the previous month row.
WITH monthly AS (
    SELECT d.year, d.month, count(*) AS rental_count,
           CAST(sum(r.rental_fee + r.late_fee) AS DECIMAL(18,2)) AS monthly_revenue
    FROM rentals r JOIN dates d ON r.date_id = d.date_id
    GROUP BY d.year, d.month
), framed AS (
    SELECT *,
           CAST(sum(monthly_revenue) OVER (ORDER BY year NULLS FIRST, month NULLS FIRST
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS running_total,
           CAST(sum(monthly_revenue) OVER () * 100 AS HUGEINT) AS total_cents,
           CAST(lag(monthly_revenue, 1, monthly_revenue) OVER (ORDER BY year NULLS FIRST, month NULLS FIRST) * 100 AS HUGEINT) AS prev_cents,
           CAST(monthly_revenue * 100 AS HUGEINT) AS rev_cents
    FROM monthly
)
SELECT year, month, rental_count, monthly_revenue, running_total,
       CASE WHEN total_cents <> 0 THEN sign(rev_cents) * sign(total_cents)
            * ((200 * abs(rev_cents * 100) + abs(total_cents)) // (2 * abs(total_cents))) / 100.0 END AS percentage_of_total,
       CASE WHEN prev_cents <> 0 THEN sign(rev_cents) * sign(prev_cents)
            * ((200 * abs(rev_cents * 100) + abs(prev_cents)) // (2 * abs(prev_cents))) / 100.0 END AS month_over_month_change
FROM framed
ORDER BY year NULLS FIRST, month NULLS FIRST
