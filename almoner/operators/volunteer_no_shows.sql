-- Volunteers with three or more sign-ups, more than half of them ABSENT.
WITH s AS (
    SELECT volunteer_id, count(*) AS signups, count(*) FILTER (WHERE participation_status = 'ABSENT') AS absences
    FROM event_volunteers GROUP BY volunteer_id
)
SELECT s.volunteer_id, v.first_name || ' ' || v.last_name AS full_name, v.phone, v.email, s.signups, s.absences,
       CASE WHEN (CAST(s.signups AS HUGEINT)) <> 0 THEN CAST(sign(CAST(s.absences AS HUGEINT) * 10000) * sign(CAST(s.signups AS HUGEINT)) * ((2 * abs(CAST(s.absences AS HUGEINT) * 10000) + abs(CAST(s.signups AS HUGEINT))) // (2 * abs(CAST(s.signups AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS absence_rate_pct
FROM s JOIN volunteer v ON v.volunteer_id = s.volunteer_id
WHERE s.signups >= 3 AND s.absences * 100 > s.signups * 50
ORDER BY absence_rate_pct DESC, s.volunteer_id
