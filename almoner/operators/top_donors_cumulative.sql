-- The ten largest donors with a row-by-row running total.
WITH t AS (
    SELECT d.donor_id, o.name, o.donor_type, sum(d.amount) AS total_donated
    FROM donation d JOIN donor o ON o.donor_id = d.donor_id GROUP BY d.donor_id, o.name, o.donor_type
    ORDER BY total_donated DESC NULLS FIRST, d.donor_id LIMIT 10
), w AS (
    SELECT *, row_number() OVER (ORDER BY total_donated DESC NULLS FIRST, donor_id) AS position,
           sum(total_donated) OVER (ORDER BY total_donated DESC NULLS FIRST, donor_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s,
           count(*) FILTER (WHERE total_donated IS NULL) OVER (ORDER BY total_donated DESC NULLS FIRST, donor_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nulls
    FROM t
)
SELECT position, donor_id, name, donor_type, total_donated, CASE WHEN nulls = 0 THEN s END AS cumulative
FROM w ORDER BY position
