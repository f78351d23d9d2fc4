-- One scorecard row per NGO.
WITH reach AS (
    SELECT p.ngo_id, count(DISTINCT ev.volunteer_id) AS vols
    FROM event_volunteers ev JOIN ngo_events e ON e.event_id = ev.event_id JOIN projects p ON p.project_id = e.project_id
    GROUP BY p.ngo_id
),
r AS (SELECT p.ngo_id, sum(d.amount) AS raised FROM donation d JOIN projects p ON p.project_id = d.project_id GROUP BY p.ngo_id),
s AS (SELECT ngo_id, count(*) AS staff_count, sum(coalesce(salary, 0)) AS payroll FROM staff GROUP BY ngo_id),
pc AS (SELECT ngo_id, count(*) AS project_count FROM projects GROUP BY ngo_id),
a AS (
    SELECT n.ngo_id, n.name, coalesce(s.staff_count, 0) AS staff_count, coalesce(s.payroll, 0) AS total_payroll,
           coalesce(pc.project_count, 0) AS project_count, coalesce(r.raised, 0) AS total_raised,
           coalesce(reach.vols, 0) AS unique_volunteers
    FROM ngo n LEFT JOIN s ON s.ngo_id = n.ngo_id LEFT JOIN pc ON pc.ngo_id = n.ngo_id
    LEFT JOIN r ON r.ngo_id = n.ngo_id LEFT JOIN reach ON reach.ngo_id = n.ngo_id
)
SELECT *, rank() OVER (ORDER BY total_raised DESC) AS fundraising_rank FROM a ORDER BY fundraising_rank, ngo_id
