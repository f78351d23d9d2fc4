-- Tasks of events before 2025 closed per event.
SELECT e.event_id, count(t.task_id) AS tasks_closed
FROM ngo_events e
LEFT JOIN event_tasks t ON t.event_id = e.event_id AND t.status IS NOT NULL AND t.status <> 'COMPLETED'
WHERE e.event_date < TIMESTAMP '2025-01-01'
GROUP BY e.event_id
