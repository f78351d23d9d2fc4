-- Task counts by exact status per event with tasks.
WITH t AS (
    SELECT event_id, count(*) AS total_tasks,
           count(*) FILTER (WHERE status = 'COMPLETED') AS completed,
           count(*) FILTER (WHERE status = 'IN PROGRESS') AS in_progress,
           count(*) FILTER (WHERE status = 'PENDING') AS pending
    FROM event_tasks GROUP BY event_id
)
SELECT e.event_id, e.name AS event_name, e.event_date, t.total_tasks, t.completed, t.in_progress, t.pending,
       CASE WHEN (CAST(t.total_tasks AS HUGEINT)) <> 0 THEN CAST(sign(CAST(t.completed AS HUGEINT) * 10000) * sign(CAST(t.total_tasks AS HUGEINT)) * ((2 * abs(CAST(t.completed AS HUGEINT) * 10000) + abs(CAST(t.total_tasks AS HUGEINT))) // (2 * abs(CAST(t.total_tasks AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS completion_rate_pct
FROM t JOIN ngo_events e ON e.event_id = t.event_id
ORDER BY completion_rate_pct DESC, e.event_id
