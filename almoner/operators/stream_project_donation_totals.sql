-- Per-project donation count and total over the whole donation table.
SELECT project_id, count(*) AS donation_count, coalesce(sum(amount), 0) AS total_amount
FROM donation GROUP BY project_id
