-- Salaries against the NGO's rounded average, with the percent rank inside the NGO.
WITH s AS (SELECT s.*, n.name AS ngo_name FROM staff s JOIN ngo n ON n.ngo_id = s.ngo_id),
a AS (SELECT ngo_id, sum(salary) AS total, count(salary) AS n FROM s GROUP BY ngo_id),
r AS (
    SELECT s.*, CASE WHEN (CAST(a.n AS HUGEINT)) <> 0 THEN CAST(sign(CAST((a.total) * 100 AS HUGEINT)) * sign(CAST(a.n AS HUGEINT)) * ((2 * abs(CAST((a.total) * 100 AS HUGEINT)) + abs(CAST(a.n AS HUGEINT))) // (2 * abs(CAST(a.n AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS avg_salary_in_ngo,
           percent_rank() OVER (PARTITION BY s.ngo_id ORDER BY s.salary ASC NULLS LAST) AS salary_percentile
    FROM s JOIN a ON a.ngo_id = s.ngo_id
)
SELECT staff_id, ngo_name, role, first_name || ' ' || last_name AS staff_name, salary, avg_salary_in_ngo,
       salary - avg_salary_in_ngo AS diff_from_avg, salary_percentile
FROM r ORDER BY ngo_name, salary DESC NULLS FIRST, staff_id
