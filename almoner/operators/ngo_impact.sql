-- Every NGO's project count and true total raised, ranked with gaps.
WITH pc AS (SELECT ngo_id, count(*) AS project_count FROM projects GROUP BY ngo_id),
r AS (SELECT p.ngo_id, sum(d.amount) AS raised FROM donation d JOIN projects p ON p.project_id = d.project_id GROUP BY p.ngo_id),
a AS (
    SELECT n.ngo_id, n.name AS ngo_name, coalesce(pc.project_count, 0) AS project_count,
           coalesce(r.raised, 0) AS total_raised
    FROM ngo n LEFT JOIN pc ON pc.ngo_id = n.ngo_id LEFT JOIN r ON r.ngo_id = n.ngo_id
)
SELECT *, rank() OVER (ORDER BY total_raised DESC) AS fundraising_rank FROM a ORDER BY fundraising_rank, ngo_id
