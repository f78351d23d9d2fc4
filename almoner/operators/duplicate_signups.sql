-- (event, volunteer) pairs stored more than once.
SELECT event_id, volunteer_id, count(*) AS copies, min(ev_id) AS keep_ev_id,
       coalesce(sum(hours_volunteered), 0) AS hours_total
FROM event_volunteers GROUP BY event_id, volunteer_id HAVING count(*) > 1
