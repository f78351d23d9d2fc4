WITH asked AS (SELECT DISTINCT volunteer_id FROM signup_requests WHERE volunteer_id IS NOT NULL)
SELECT a.volunteer_id, s.ev_id, v.first_name || ' ' || v.last_name AS full_name, s.event_name,
       strftime(s.event_date, '%Y-%m-%d') AS event_date, s.participation_status, s.hours_volunteered,
       CASE WHEN v.volunteer_id IS NULL THEN 'NOT FOUND' ELSE (
           SELECT CASE WHEN coalesce(sum(h.hours_volunteered), 0) >= 100 THEN 'EXPERT' WHEN coalesce(sum(h.hours_volunteered), 0) >= 50 THEN 'EXPERIENCED'
                       WHEN coalesce(sum(h.hours_volunteered), 0) >= 10 THEN 'ACTIVE' ELSE 'BEGINNER' END
           FROM event_volunteers h WHERE h.volunteer_id = v.volunteer_id) END AS status
FROM asked a LEFT JOIN volunteer v ON v.volunteer_id = a.volunteer_id
LEFT JOIN (SELECT w.*, e.name AS event_name, e.event_date FROM event_volunteers w JOIN ngo_events e ON e.event_id = w.event_id) s
  ON s.volunteer_id = v.volunteer_id
