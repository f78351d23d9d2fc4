-- Hours per volunteer over every sign-up in any status.
SELECT v.volunteer_id, coalesce(sum(ev.hours_volunteered), 0) AS total_hours
FROM volunteer v LEFT JOIN event_volunteers ev ON ev.volunteer_id = v.volunteer_id
GROUP BY v.volunteer_id
