-- Giving donors grouped by gift count.
WITH per_donor AS (
    SELECT d.donor_id, count(*) AS gifts, sum(d.amount) AS total
    FROM donation d JOIN donor o ON o.donor_id = d.donor_id GROUP BY d.donor_id
), cat AS (
    SELECT CASE WHEN gifts = 1 THEN 'ONE-TIME' WHEN gifts <= 5 THEN 'REGULAR' ELSE 'LOYAL' END AS donor_category,
           total FROM per_donor
), g AS (
    SELECT donor_category, count(*) AS donor_count, sum(total) AS total_contributed, count(total) AS n
    FROM cat GROUP BY donor_category
)
SELECT donor_category, donor_count, total_contributed, CASE WHEN (CAST(n AS HUGEINT)) <> 0 THEN CAST(sign(CAST((total_contributed) * 100 AS HUGEINT)) * sign(CAST(n AS HUGEINT)) * ((2 * abs(CAST((total_contributed) * 100 AS HUGEINT)) + abs(CAST(n AS HUGEINT))) // (2 * abs(CAST(n AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS avg_contribution
FROM g ORDER BY total_contributed DESC NULLS FIRST
