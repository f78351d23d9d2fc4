-- Staff per NGO with head count, payroll (NULL salary as 0) and average.
WITH t AS (SELECT ngo_id, count(*) AS total_staff, sum(coalesce(salary, 0)) AS total_payroll FROM staff GROUP BY ngo_id)
SELECT n.ngo_id, s.staff_id, s.first_name || ' ' || s.last_name AS staff_name, s.role, s.salary,
       coalesce(t.total_staff, 0) AS total_staff, coalesce(t.total_payroll, 0) AS total_payroll,
       CASE WHEN (CAST(t.total_staff AS HUGEINT)) <> 0 THEN CAST(sign(CAST((t.total_payroll) * 100 AS HUGEINT)) * sign(CAST(t.total_staff AS HUGEINT)) * ((2 * abs(CAST((t.total_payroll) * 100 AS HUGEINT)) + abs(CAST(t.total_staff AS HUGEINT))) // (2 * abs(CAST(t.total_staff AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS avg_salary
FROM ngo n LEFT JOIN staff s ON s.ngo_id = n.ngo_id LEFT JOIN t ON t.ngo_id = n.ngo_id
ORDER BY n.ngo_id, s.salary DESC NULLS FIRST, s.staff_id
