-- NGO efficiency with each donation counted once.
WITH s AS (SELECT ngo_id, count(*) AS staff_count FROM staff GROUP BY ngo_id),
p AS (SELECT ngo_id, count(*) AS project_count FROM projects GROUP BY ngo_id),
r AS (SELECT p.ngo_id, sum(d.amount) AS raised FROM donation d JOIN projects p ON p.project_id = d.project_id GROUP BY p.ngo_id),
a AS (
    SELECT n.ngo_id, n.name AS ngo_name, n.founded_date, 2025 - year(n.founded_date) AS years_active,
           coalesce(s.staff_count, 0) AS staff_count, coalesce(p.project_count, 0) AS project_count,
           coalesce(r.raised, 0) AS total_raised
    FROM ngo n LEFT JOIN s ON s.ngo_id = n.ngo_id LEFT JOIN p ON p.ngo_id = n.ngo_id LEFT JOIN r ON r.ngo_id = n.ngo_id
)
SELECT ngo_id, ngo_name, founded_date, years_active, staff_count, project_count, total_raised,
       CASE WHEN (CAST(staff_count AS HUGEINT)) <> 0 THEN CAST(sign(CAST((total_raised) * 100 AS HUGEINT)) * sign(CAST(staff_count AS HUGEINT)) * ((2 * abs(CAST((total_raised) * 100 AS HUGEINT)) + abs(CAST(staff_count AS HUGEINT))) // (2 * abs(CAST(staff_count AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS donations_per_staff,
       CASE WHEN (CAST(project_count AS HUGEINT)) <> 0 THEN CAST(sign(CAST((total_raised) * 100 AS HUGEINT)) * sign(CAST(project_count AS HUGEINT)) * ((2 * abs(CAST((total_raised) * 100 AS HUGEINT)) + abs(CAST(project_count AS HUGEINT))) // (2 * abs(CAST(project_count AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS donations_per_project
FROM a ORDER BY donations_per_staff DESC NULLS LAST, ngo_id
