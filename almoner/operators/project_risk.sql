-- Project risk on sums of distinct amounts, as originally reported; the label uses the exact ratio.
WITH don AS (SELECT project_id, sum(amount) AS donated FROM (SELECT DISTINCT project_id, amount FROM donation WHERE amount IS NOT NULL) GROUP BY project_id),
exp AS (SELECT project_id, sum(amount) AS spent FROM (SELECT DISTINCT project_id, amount FROM expenses WHERE amount IS NOT NULL) GROUP BY project_id),
m AS (
    SELECT p.project_id, p.name, coalesce(don.donated, 0) AS total_donations, coalesce(exp.spent, 0) AS total_expenses
    FROM projects p LEFT JOIN don ON don.project_id = p.project_id LEFT JOIN exp ON exp.project_id = p.project_id
)
SELECT project_id, name, total_donations, total_expenses,
       CASE WHEN (CAST((total_donations) * 100 AS HUGEINT)) <> 0 THEN CAST(sign(CAST((total_expenses) * 100 AS HUGEINT) * 10000) * sign(CAST((total_donations) * 100 AS HUGEINT)) * ((2 * abs(CAST((total_expenses) * 100 AS HUGEINT) * 10000) + abs(CAST((total_donations) * 100 AS HUGEINT))) // (2 * abs(CAST((total_donations) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS expense_ratio_pct,
       CASE WHEN total_donations > 0 AND total_expenses > total_donations THEN 'CRITICAL'
            WHEN total_donations < 0 AND total_expenses < total_donations THEN 'CRITICAL'
            WHEN total_donations > 0 AND total_expenses * 10 > total_donations * 8 THEN 'AT RISK'
            WHEN total_donations < 0 AND total_expenses * 10 < total_donations * 8 THEN 'AT RISK'
            WHEN total_donations > 0 AND total_expenses * 10 > total_donations * 6 THEN 'WATCH'
            WHEN total_donations < 0 AND total_expenses * 10 < total_donations * 6 THEN 'WATCH'
            ELSE 'HEALTHY' END AS risk_level
FROM m
ORDER BY expense_ratio_pct DESC NULLS LAST, project_id
