-- One finance row per project on true sums.
WITH don AS (SELECT project_id, sum(amount) AS donated FROM donation GROUP BY project_id),
exp AS (SELECT project_id, sum(amount) AS spent FROM expenses GROUP BY project_id),
m AS (
    SELECT p.project_id, p.name, p.budget, coalesce(don.donated, 0) AS donated, coalesce(exp.spent, 0) AS spent
    FROM projects p LEFT JOIN don ON don.project_id = p.project_id LEFT JOIN exp ON exp.project_id = p.project_id
)
SELECT project_id, budget, donated, spent, donated - spent AS balance,
       coalesce(CASE WHEN (CAST((budget) * 100 AS HUGEINT)) <> 0 THEN CAST(sign(CAST((spent) * 100 AS HUGEINT) * 10000) * sign(CAST((budget) * 100 AS HUGEINT)) * ((2 * abs(CAST((spent) * 100 AS HUGEINT) * 10000) + abs(CAST((budget) * 100 AS HUGEINT))) // (2 * abs(CAST((budget) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END, 0) AS utilization_pct,
       CASE WHEN (CAST((budget) * 100 AS HUGEINT)) <> 0 THEN CAST(sign(CAST((donated) * 100 AS HUGEINT) * 10000) * sign(CAST((budget) * 100 AS HUGEINT)) * ((2 * abs(CAST((donated) * 100 AS HUGEINT) * 10000) + abs(CAST((budget) * 100 AS HUGEINT))) // (2 * abs(CAST((budget) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS funding_pct,
       CASE WHEN donated > 0 AND spent > donated THEN 'CRITICAL'
            WHEN donated < 0 AND spent < donated THEN 'CRITICAL'
            WHEN donated > 0 AND spent * 10 > donated * 8 THEN 'AT RISK'
            WHEN donated < 0 AND spent * 10 < donated * 8 THEN 'AT RISK'
            WHEN donated > 0 AND spent * 10 > donated * 6 THEN 'WATCH'
            WHEN donated < 0 AND spent * 10 < donated * 6 THEN 'WATCH'
            ELSE 'HEALTHY' END AS risk_level,
       coalesce(spent > budget, false) AS over_budget
FROM m
