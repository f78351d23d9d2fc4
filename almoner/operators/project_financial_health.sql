-- Project finance on sums of distinct amounts, as originally reported.
WITH don AS (SELECT project_id, sum(amount) AS donated FROM (SELECT DISTINCT project_id, amount FROM donation WHERE amount IS NOT NULL) GROUP BY project_id),
exp AS (SELECT project_id, sum(amount) AS spent FROM (SELECT DISTINCT project_id, amount FROM expenses WHERE amount IS NOT NULL) GROUP BY project_id),
m AS (
    SELECT p.project_id, p.name AS project_name, p.budget,
           coalesce(don.donated, 0) AS total_donated, coalesce(exp.spent, 0) AS total_expenses
    FROM projects p LEFT JOIN don ON don.project_id = p.project_id LEFT JOIN exp ON exp.project_id = p.project_id
)
SELECT project_id, project_name, budget, total_donated, total_expenses,
       total_donated - total_expenses AS net_balance,
       CASE WHEN (CAST((budget) * 100 AS HUGEINT)) <> 0 THEN CAST(sign(CAST((total_donated) * 100 AS HUGEINT) * 10000) * sign(CAST((budget) * 100 AS HUGEINT)) * ((2 * abs(CAST((total_donated) * 100 AS HUGEINT) * 10000) + abs(CAST((budget) * 100 AS HUGEINT))) // (2 * abs(CAST((budget) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS funding_pct,
       CASE WHEN total_donated - total_expenses > 0 THEN 'PROFITABLE'
            WHEN total_donated - total_expenses < 0 THEN 'DEFICIT' ELSE 'BREAK-EVEN' END AS financial_status
FROM m
ORDER BY net_balance DESC, project_id
