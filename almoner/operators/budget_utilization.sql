-- Spending as a percentage of budget; 0 when the budget is 0 or NULL.
WITH s AS (SELECT project_id, coalesce(sum(amount), 0) AS spent FROM expenses GROUP BY project_id)
SELECT p.project_id, coalesce(CASE WHEN (CAST((p.budget) * 100 AS HUGEINT)) <> 0 THEN CAST(sign(CAST((coalesce(s.spent, 0)) * 100 AS HUGEINT) * 10000) * sign(CAST((p.budget) * 100 AS HUGEINT)) * ((2 * abs(CAST((coalesce(s.spent, 0)) * 100 AS HUGEINT) * 10000) + abs(CAST((p.budget) * 100 AS HUGEINT))) // (2 * abs(CAST((p.budget) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END, 0) AS utilization_pct
FROM projects p LEFT JOIN s ON s.project_id = p.project_id
