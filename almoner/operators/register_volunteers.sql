-- Sign-up requests as single calls in seq order.
WITH r AS (SELECT DISTINCT seq, event_id, volunteer_id, hours_volunteered, hours_given FROM signup_requests),
c AS (
    SELECT r.*,
           EXISTS (SELECT 1 FROM event_volunteers ev WHERE ev.event_id = r.event_id AND ev.volunteer_id = r.volunteer_id) AS stored,
           r.event_id IN (SELECT event_id FROM ngo_events) AND r.volunteer_id IN (SELECT volunteer_id FROM volunteer) AS fk_ok
    FROM r
), f AS (
    SELECT event_id, volunteer_id, min(seq) AS first_seq FROM c
    WHERE event_id IS NOT NULL AND volunteer_id IS NOT NULL AND NOT stored AND fk_ok GROUP BY event_id, volunteer_id
), o AS (
    SELECT c.seq, c.event_id, c.volunteer_id,
           CASE WHEN c.hours_given THEN c.hours_volunteered ELSE 0 END AS hours_volunteered,
           CASE WHEN c.event_id IS NULL OR c.volunteer_id IS NULL THEN 'NOT_NULL'
                WHEN c.stored OR (f.first_seq IS NOT NULL AND c.seq > f.first_seq) THEN 'DUPLICATE'
                WHEN NOT c.fk_ok THEN 'FOREIGN_KEY' ELSE 'INSERTED' END AS outcome
    FROM c LEFT JOIN f ON f.event_id = c.event_id AND f.volunteer_id = c.volunteer_id
)
SELECT seq, outcome,
       CASE WHEN outcome = 'INSERTED' THEN (SELECT coalesce(max(ev_id), 0) FROM event_volunteers)
            + row_number() OVER (PARTITION BY outcome = 'INSERTED' ORDER BY seq) END AS ev_id,
       event_id, volunteer_id, hours_volunteered
FROM o
