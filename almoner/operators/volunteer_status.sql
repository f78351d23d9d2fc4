-- Experience level per volunteer from total hours.
WITH x AS (
    SELECT v.volunteer_id, coalesce(sum(ev.hours_volunteered), 0) AS h
    FROM volunteer v LEFT JOIN event_volunteers ev ON ev.volunteer_id = v.volunteer_id GROUP BY v.volunteer_id
)
SELECT volunteer_id, CASE WHEN h >= 100 THEN 'EXPERT' WHEN h >= 50 THEN 'EXPERIENCED' WHEN h >= 10 THEN 'ACTIVE' ELSE 'BEGINNER' END AS status FROM x
