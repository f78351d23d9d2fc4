-- Balance per project, a loss labelled NEGATIVE BALANCE.
WITH don AS (SELECT project_id, sum(amount) AS donated FROM donation GROUP BY project_id),
exp AS (SELECT project_id, sum(amount) AS spent FROM expenses GROUP BY project_id),
m AS (
    SELECT p.project_id, p.name, p.budget, coalesce(don.donated, 0) AS donated, coalesce(exp.spent, 0) AS spent
    FROM projects p LEFT JOIN don ON don.project_id = p.project_id LEFT JOIN exp ON exp.project_id = p.project_id
)
SELECT project_id, true AS found, name, donated - spent AS balance,
       CASE WHEN donated - spent > 0 THEN 'PROFITABLE' WHEN donated - spent < 0 THEN 'NEGATIVE BALANCE'
            ELSE 'BREAK-EVEN' END AS status
FROM m
