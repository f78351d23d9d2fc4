-- Deleting every volunteer: refused while a sign-up names the volunteer.
SELECT v.volunteer_id,
       CASE WHEN EXISTS (SELECT 1 FROM event_volunteers ev WHERE ev.volunteer_id = v.volunteer_id)
            THEN 'REFUSED' ELSE 'DELETED' END AS outcome
FROM volunteer v
