WITH moves AS (
    SELECT project_id, CAST(donation_date AS DATE) AS day, amount FROM donation
    UNION ALL
    SELECT project_id, CAST(expense_date AS DATE), -amount FROM expenses
), balances AS (
    SELECT a.project_id, a.day, sum(b.amount) AS balance
    FROM (SELECT DISTINCT project_id, day FROM moves WHERE day IS NOT NULL AND amount IS NOT NULL) a
    JOIN moves b ON b.project_id = a.project_id AND b.day <= a.day
    GROUP BY a.project_id, a.day
)
SELECT p.project_id, p.name, min(b.day) FILTER (b.balance < 0) AS first_short_date, min(b.balance) AS lowest_balance,
       arg_min(b.day, (b.balance, b.day)) AS lowest_date, arg_max(b.balance, b.day) AS final_balance
FROM projects p JOIN balances b ON b.project_id = p.project_id
GROUP BY p.project_id, p.name HAVING min(b.balance) < 0
