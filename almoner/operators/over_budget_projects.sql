-- Projects that spent strictly more than a non-NULL budget.
WITH don AS (SELECT project_id, sum(amount) AS donated FROM donation GROUP BY project_id),
exp AS (SELECT project_id, sum(amount) AS spent FROM expenses GROUP BY project_id),
m AS (
    SELECT p.project_id, p.name, p.budget, coalesce(don.donated, 0) AS donated, coalesce(exp.spent, 0) AS spent
    FROM projects p LEFT JOIN don ON don.project_id = p.project_id LEFT JOIN exp ON exp.project_id = p.project_id
),
o AS (SELECT * FROM m WHERE budget IS NOT NULL AND spent > budget)
SELECT project_id, name, budget, spent AS total_expenses, spent - budget AS deficit,
       (SELECT count(*) FROM o) AS over_budget_count
FROM o ORDER BY deficit DESC, project_id
