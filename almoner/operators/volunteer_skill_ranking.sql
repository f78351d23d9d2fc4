-- Volunteer hours ranked within each exact skills label.
WITH hours AS (
    SELECT volunteer_id, sum(hours_volunteered) AS h FROM event_volunteers GROUP BY volunteer_id
), v AS (
    SELECT v.volunteer_id, v.first_name || ' ' || v.last_name AS full_name, v.skills,
           coalesce(h.h, 0) AS total_hours
    FROM volunteer v LEFT JOIN hours h ON h.volunteer_id = v.volunteer_id
), r AS (
    SELECT *, rank() OVER (PARTITION BY skills ORDER BY total_hours DESC) AS rank_in_skill,
           sum(total_hours) OVER (PARTITION BY skills) AS label_hours
    FROM v
)
SELECT volunteer_id, full_name, skills, total_hours, rank_in_skill,
       CASE WHEN (CAST((label_hours) * 100 AS HUGEINT)) <> 0 THEN CAST(sign(CAST((total_hours) * 100 AS HUGEINT) * 10000) * sign(CAST((label_hours) * 100 AS HUGEINT)) * ((2 * abs(CAST((total_hours) * 100 AS HUGEINT) * 10000) + abs(CAST((label_hours) * 100 AS HUGEINT))) // (2 * abs(CAST((label_hours) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS pct_of_skill_total
FROM r
ORDER BY skills NULLS LAST, rank_in_skill, volunteer_id
