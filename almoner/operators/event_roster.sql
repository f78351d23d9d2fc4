-- Volunteers signed up per event, by hours with NULL hours first.
SELECT ev.event_id, ev.ev_id, ev.volunteer_id, v.first_name || ' ' || v.last_name AS full_name, v.skills,
       ev.participation_status, ev.hours_volunteered
FROM event_volunteers ev JOIN volunteer v ON v.volunteer_id = ev.volunteer_id
ORDER BY ev.event_id, ev.hours_volunteered DESC NULLS FIRST, ev.ev_id
