-- Skills labels per project, split into hour quartiles.
WITH linked AS (
    SELECT p.project_id, p.name AS project_name, v.skills, ev.volunteer_id, ev.hours_volunteered
    FROM event_volunteers ev
    JOIN ngo_events e ON e.event_id = ev.event_id
    JOIN projects p ON p.project_id = e.project_id
    JOIN volunteer v ON v.volunteer_id = ev.volunteer_id
), g AS (
    SELECT project_id, project_name, skills, count(DISTINCT volunteer_id) AS volunteers_with_skill,
           sum(hours_volunteered) AS total_skill_hours
    FROM linked GROUP BY project_id, project_name, skills
)
SELECT *, ntile(4) OVER (PARTITION BY project_id ORDER BY total_skill_hours DESC NULLS FIRST, skills NULLS LAST)
       AS skill_quartile
FROM g ORDER BY project_name, project_id, total_skill_hours DESC NULLS FIRST, skills NULLS LAST
