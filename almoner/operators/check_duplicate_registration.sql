-- Sign-up requests for a pair already stored or asked for at a smaller seq.
WITH r AS (SELECT DISTINCT seq, event_id, volunteer_id FROM signup_requests
     WHERE event_id IN (SELECT event_id FROM ngo_events) AND volunteer_id IN (SELECT volunteer_id FROM volunteer))
SELECT r.seq, r.event_id, r.volunteer_id,
       CASE WHEN EXISTS (SELECT 1 FROM event_volunteers ev WHERE ev.event_id = r.event_id AND ev.volunteer_id = r.volunteer_id)
              OR EXISTS (SELECT 1 FROM r q WHERE q.event_id = r.event_id AND q.volunteer_id = r.volunteer_id AND q.seq < r.seq)
            THEN '-20004' END AS error_code
FROM r
