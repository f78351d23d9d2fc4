-- Spending per project and category with the category's share of the project.
WITH c AS (
    SELECT project_id, category, count(*) AS expense_count, sum(amount) AS category_total
    FROM expenses GROUP BY project_id, category
), w AS (SELECT *, sum(category_total) OVER (PARTITION BY project_id) AS project_total FROM c)
SELECT project_id, category, expense_count, category_total,
       CASE WHEN (CAST((project_total) * 100 AS HUGEINT)) <> 0 THEN CAST(sign(CAST((category_total) * 100 AS HUGEINT) * 10000) * sign(CAST((project_total) * 100 AS HUGEINT)) * ((2 * abs(CAST((category_total) * 100 AS HUGEINT) * 10000) + abs(CAST((project_total) * 100 AS HUGEINT))) // (2 * abs(CAST((project_total) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS pct_of_project
FROM w ORDER BY project_id, category_total DESC NULLS FIRST, category NULLS LAST
