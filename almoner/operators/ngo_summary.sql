-- Per NGO: name, money raised and unique volunteers.
WITH reach AS (
    SELECT p.ngo_id, count(DISTINCT ev.volunteer_id) AS vols
    FROM event_volunteers ev JOIN ngo_events e ON e.event_id = ev.event_id JOIN projects p ON p.project_id = e.project_id
    GROUP BY p.ngo_id
),
r AS (SELECT p.ngo_id, sum(d.amount) AS raised FROM donation d JOIN projects p ON p.project_id = d.project_id GROUP BY p.ngo_id)
SELECT n.ngo_id, true AS found, n.name, coalesce(r.raised, 0) AS total_raised, coalesce(reach.vols, 0) AS unique_volunteers
FROM ngo n LEFT JOIN r ON r.ngo_id = n.ngo_id LEFT JOIN reach ON reach.ngo_id = n.ngo_id
