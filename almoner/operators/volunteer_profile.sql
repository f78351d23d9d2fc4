-- One profile row per volunteer.
WITH a AS (
    SELECT volunteer_id, count(DISTINCT event_id) AS e, coalesce(sum(hours_volunteered), 0) AS h,
           count(*) FILTER (WHERE participation_status = 'PRESENT') AS p
    FROM event_volunteers GROUP BY volunteer_id
), x AS (
    SELECT v.volunteer_id, coalesce(a.e, 0) AS events_participated, coalesce(a.h, 0) AS h, coalesce(a.p, 0) AS times_present
    FROM volunteer v LEFT JOIN a ON a.volunteer_id = v.volunteer_id
)
SELECT volunteer_id, events_participated, h AS total_hours, times_present, CASE WHEN h >= 100 THEN 'EXPERT' WHEN h >= 50 THEN 'EXPERIENCED' WHEN h >= 10 THEN 'ACTIVE' ELSE 'BEGINNER' END AS level,
       round(0.3 * events_participated + 0.5 * h + 0.2 * times_present, 2) AS engagement_score
FROM x
