-- Gifts and expenses as stretches of their project's money; those that overlap belong together.
WITH gifts AS (
    SELECT project_id, donation_id, donor_id, amount,
           sum(amount) OVER (PARTITION BY project_id ORDER BY donation_date, donation_id, amount ROWS UNBOUNDED PRECEDING) AS upto
    FROM donation WHERE donation_date IS NOT NULL AND amount > 0
), costs AS (
    SELECT project_id, expense_id, category, amount,
           sum(amount) OVER (PARTITION BY project_id ORDER BY expense_date, expense_id, amount ROWS UNBOUNDED PRECEDING) AS upto
    FROM expenses WHERE expense_date IS NOT NULL AND amount > 0
)
SELECT g.project_id, donation_id, expense_id, donor_id, category,
       least(g.upto, c.upto) - greatest(g.upto - g.amount, c.upto - c.amount) AS amount_used
FROM gifts g JOIN costs c ON g.project_id IS NOT DISTINCT FROM c.project_id
    AND g.upto - g.amount < c.upto AND c.upto - c.amount < g.upto
