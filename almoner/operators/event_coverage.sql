-- Sign-ups, hours and attendance per event.
WITH s AS (
    SELECT event_id, count(*) AS n, sum(hours_volunteered) AS h,
           count(*) FILTER (WHERE participation_status = 'PRESENT') AS attended,
           count(*) FILTER (WHERE participation_status = 'ABSENT') AS absent
    FROM event_volunteers GROUP BY event_id
)
SELECT e.event_id, e.name AS event_name, e.event_date, e.location,
       coalesce(s.n, 0) AS volunteers_assigned, coalesce(s.h, 0) AS total_hours,
       coalesce(s.attended, 0) AS attended, coalesce(s.absent, 0) AS absent,
       CASE WHEN (CAST(coalesce(s.n, 0) AS HUGEINT)) <> 0 THEN CAST(sign(CAST(coalesce(s.attended, 0) AS HUGEINT) * 10000) * sign(CAST(coalesce(s.n, 0) AS HUGEINT)) * ((2 * abs(CAST(coalesce(s.attended, 0) AS HUGEINT) * 10000) + abs(CAST(coalesce(s.n, 0) AS HUGEINT))) // (2 * abs(CAST(coalesce(s.n, 0) AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS attendance_rate_pct
FROM ngo_events e LEFT JOIN s ON s.event_id = e.event_id
ORDER BY attendance_rate_pct NULLS LAST, e.event_id
