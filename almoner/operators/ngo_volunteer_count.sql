-- Exact distinct volunteers over sign-ups to events of each NGO's projects.
WITH reach AS (
    SELECT p.ngo_id, count(DISTINCT ev.volunteer_id) AS vols
    FROM event_volunteers ev JOIN ngo_events e ON e.event_id = ev.event_id JOIN projects p ON p.project_id = e.project_id
    GROUP BY p.ngo_id
)
SELECT n.ngo_id, coalesce(reach.vols, 0) AS volunteer_count FROM ngo n LEFT JOIN reach ON reach.ngo_id = n.ngo_id
