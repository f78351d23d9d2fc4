-- Donation money per project; 0 when there is none.
SELECT p.project_id, coalesce(sum(d.amount), 0) AS total_donations
FROM projects p LEFT JOIN donation d ON d.project_id = p.project_id
GROUP BY p.project_id
