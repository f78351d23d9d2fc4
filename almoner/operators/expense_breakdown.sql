-- Expenses per non-NULL category against the grand total of all expenses.
WITH g AS (SELECT sum(amount) AS grand FROM expenses),
c AS (
    SELECT category, count(*) AS expense_count, sum(amount) AS cat_total, count(amount) AS n,
           max(amount) AS max_single_expense
    FROM expenses WHERE category IS NOT NULL GROUP BY category
)
SELECT category, expense_count, cat_total, CASE WHEN (CAST((g.grand) * 100 AS HUGEINT)) <> 0 THEN CAST(sign(CAST((cat_total) * 100 AS HUGEINT) * 10000) * sign(CAST((g.grand) * 100 AS HUGEINT)) * ((2 * abs(CAST((cat_total) * 100 AS HUGEINT) * 10000) + abs(CAST((g.grand) * 100 AS HUGEINT))) // (2 * abs(CAST((g.grand) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS pct_of_total,
       CASE WHEN (CAST(n AS HUGEINT)) <> 0 THEN CAST(sign(CAST((cat_total) * 100 AS HUGEINT)) * sign(CAST(n AS HUGEINT)) * ((2 * abs(CAST((cat_total) * 100 AS HUGEINT)) + abs(CAST(n AS HUGEINT))) // (2 * abs(CAST(n AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS avg_expense_amount, max_single_expense
FROM c, g
ORDER BY cat_total DESC NULLS FIRST, category
