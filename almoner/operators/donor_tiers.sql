-- The ten largest donors in value tiers.
WITH t AS (
    SELECT d.donor_id, o.name, sum(d.amount) AS total_amount
    FROM donation d JOIN donor o ON o.donor_id = d.donor_id GROUP BY d.donor_id, o.name
    ORDER BY total_amount DESC NULLS FIRST, d.donor_id LIMIT 10
)
SELECT row_number() OVER (ORDER BY total_amount DESC NULLS FIRST, donor_id) AS position, donor_id, name, total_amount,
       CASE WHEN total_amount >= 5000000 THEN 'PLATINUM' WHEN total_amount >= 1000000 THEN 'GOLD'
            WHEN total_amount >= 500000 THEN 'SILVER' ELSE 'BRONZE' END AS category,
       count(*) OVER () AS donors_processed
FROM t ORDER BY position
