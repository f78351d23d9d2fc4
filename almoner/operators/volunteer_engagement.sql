-- The twenty most engaged volunteers.
WITH a AS (
    SELECT volunteer_id, count(DISTINCT event_id) AS events_participated,
           coalesce(sum(hours_volunteered), 0) AS total_hours,
           count(*) FILTER (WHERE participation_status = 'PRESENT') AS times_present
    FROM event_volunteers GROUP BY volunteer_id
)
SELECT v.volunteer_id, v.first_name || ' ' || v.last_name AS volunteer_name, v.skills, v.availability,
       a.events_participated, a.total_hours, a.times_present,
       round(0.3 * a.events_participated + 0.5 * a.total_hours + 0.2 * a.times_present, 2) AS engagement_score
FROM a JOIN volunteer v ON v.volunteer_id = a.volunteer_id
ORDER BY engagement_score DESC, v.volunteer_id
LIMIT 20
