-- Sign-ups to existing events per volunteer, with the volunteer's level.
WITH x AS (
    SELECT v.volunteer_id, coalesce(sum(ev.hours_volunteered), 0) AS h
    FROM volunteer v LEFT JOIN event_volunteers ev ON ev.volunteer_id = v.volunteer_id GROUP BY v.volunteer_id
), s AS (
    SELECT ev.ev_id, ev.volunteer_id, e.name AS event_name, e.event_date, ev.participation_status, ev.hours_volunteered
    FROM event_volunteers ev JOIN ngo_events e ON e.event_id = ev.event_id
)
SELECT v.volunteer_id, s.ev_id, v.first_name || ' ' || v.last_name AS full_name, s.event_name,
       strftime(s.event_date, '%Y-%m-%d') AS event_date, s.participation_status, s.hours_volunteered,
       CASE WHEN h >= 100 THEN 'EXPERT' WHEN h >= 50 THEN 'EXPERIENCED' WHEN h >= 10 THEN 'ACTIVE' ELSE 'BEGINNER' END AS status
FROM volunteer v JOIN x ON x.volunteer_id = v.volunteer_id LEFT JOIN s ON s.volunteer_id = v.volunteer_id
ORDER BY v.volunteer_id, event_date NULLS LAST, s.ev_id
