WITH present AS (
    SELECT event_id, count(DISTINCT volunteer_id) AS n FROM event_volunteers WHERE participation_status = 'PRESENT' GROUP BY event_id
)
SELECT e.event_id, e.name AS event_name, e.event_date, p.planned_volunteers, coalesce(v.n, 0) AS present_volunteers,
       p.planned_volunteers - coalesce(v.n, 0) AS shortfall
FROM ngo_events e JOIN event_plans p ON p.event_id = e.event_id LEFT JOIN present v ON v.event_id = e.event_id
WHERE p.planned_volunteers > coalesce(v.n, 0)
