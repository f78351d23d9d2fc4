-- Top five NGOs by donation money through their projects.
WITH per_ngo AS (
    SELECT n.ngo_id, n.name AS ngo_name, count(*) AS total_donations, sum(d.amount) AS total_amount,
           count(d.amount) AS n_amounts
    FROM donation d
    JOIN projects p ON p.project_id = d.project_id
    JOIN ngo n ON n.ngo_id = p.ngo_id
    GROUP BY n.ngo_id, n.name
)
SELECT ngo_id, ngo_name, total_donations, total_amount,
       CASE WHEN (CAST(n_amounts AS HUGEINT)) <> 0 THEN CAST(sign(CAST((total_amount) * 100 AS HUGEINT)) * sign(CAST(n_amounts AS HUGEINT)) * ((2 * abs(CAST((total_amount) * 100 AS HUGEINT)) + abs(CAST(n_amounts AS HUGEINT))) // (2 * abs(CAST(n_amounts AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS avg_donation
FROM per_ngo
ORDER BY total_amount DESC NULLS FIRST, ngo_id
LIMIT 5
