-- Monthly expense totals and the change from the previous month row.
WITH m AS (
    SELECT strftime(expense_date, '%Y-%m') AS month, sum(amount) AS monthly_total, count(*) AS expense_count
    FROM expenses GROUP BY 1
)
SELECT month, monthly_total, expense_count,
       monthly_total - CASE WHEN row_number() OVER (ORDER BY month NULLS LAST) = 1 THEN 0
                            ELSE lag(monthly_total) OVER (ORDER BY month NULLS LAST) END AS change
FROM m ORDER BY month NULLS LAST
