-- Every candidate of every coming event, ranked; those within the open places are invited.
WITH short AS (
    SELECT e.event_id, e.project_id, p.planned_volunteers - count(DISTINCT s.volunteer_id) AS places
    FROM ngo_events e JOIN event_plans p USING (event_id) LEFT JOIN event_volunteers s USING (event_id)
    WHERE e.event_date >= TIMESTAMP '2025-01-01'
    GROUP BY e.event_id, e.project_id, p.planned_volunteers
    HAVING places > 0
), came AS (
    SELECT e.project_id, s.volunteer_id, v.email, count(DISTINCT e.event_id) AS earlier_events
    FROM event_volunteers s JOIN ngo_events e USING (event_id) JOIN volunteer v USING (volunteer_id)
    WHERE s.participation_status = 'PRESENT' AND e.event_date < TIMESTAMP '2025-01-01'
    GROUP BY ALL
), invited AS (
    SELECT event_id, row_number() OVER (PARTITION BY event_id ORDER BY earlier_events DESC, volunteer_id)::INTEGER AS position,
           volunteer_id, email, earlier_events, places
    FROM short JOIN came USING (project_id)
    WHERE NOT EXISTS (SELECT 1 FROM event_volunteers s WHERE s.event_id = short.event_id AND s.volunteer_id = came.volunteer_id)
)
SELECT event_id, position, volunteer_id, email, earlier_events FROM invited WHERE position <= places
