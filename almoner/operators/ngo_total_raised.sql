-- Money raised per NGO through its existing projects.
WITH r AS (SELECT p.ngo_id, sum(d.amount) AS raised FROM donation d JOIN projects p ON p.project_id = d.project_id GROUP BY p.ngo_id)
SELECT n.ngo_id, coalesce(r.raised, 0) AS total_raised FROM ngo n LEFT JOIN r ON r.ngo_id = n.ngo_id
