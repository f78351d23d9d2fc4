WITH staff_ AS (SELECT staff_id, ngo_id IN (SELECT ngo_id FROM ngo) AS stays FROM staff),
projects_ AS (
    SELECT p.project_id, n.ngo_id IS NULL OR s.staff_id IS NULL AS missing, n.ngo_id IS NOT NULL AND coalesce(s.stays, false) AS stays
    FROM projects p LEFT JOIN ngo n ON n.ngo_id = p.ngo_id LEFT JOIN staff_ s ON s.staff_id = p.staff_id
), events_ AS (
    SELECT e.event_id, p.project_id IS NULL AS missing, coalesce(p.stays, false) AS stays
    FROM ngo_events e LEFT JOIN projects_ p ON p.project_id = e.project_id
), judged AS (
    SELECT 'staff' AS table_name, staff_id AS row_key, NOT stays AS missing, stays FROM staff_
    UNION ALL SELECT 'projects', project_id, missing, stays FROM projects_
    UNION ALL SELECT 'ngo_events', event_id, missing, stays FROM events_
    UNION ALL SELECT 'donation', d.donation_id, r.donor_id IS NULL OR p.project_id IS NULL, r.donor_id IS NOT NULL AND coalesce(p.stays, false)
    FROM donation d LEFT JOIN donor r ON r.donor_id = d.donor_id LEFT JOIN projects_ p ON p.project_id = d.project_id
    UNION ALL SELECT 'expenses', x.expense_id, s.staff_id IS NULL OR p.project_id IS NULL, coalesce(s.stays, false) AND coalesce(p.stays, false)
    FROM expenses x LEFT JOIN staff_ s ON s.staff_id = x.staff_id LEFT JOIN projects_ p ON p.project_id = x.project_id
    UNION ALL SELECT 'event_tasks', k.task_id, e.event_id IS NULL, coalesce(e.stays, false)
    FROM event_tasks k LEFT JOIN events_ e ON e.event_id = k.event_id
    UNION ALL SELECT 'event_volunteers', w.ev_id, e.event_id IS NULL OR v.volunteer_id IS NULL, coalesce(e.stays, false) AND v.volunteer_id IS NOT NULL
    FROM event_volunteers w LEFT JOIN events_ e ON e.event_id = w.event_id LEFT JOIN volunteer v ON v.volunteer_id = w.volunteer_id
)
SELECT table_name, row_key, CASE WHEN missing THEN 'MISSING' ELSE 'CASCADE' END AS cause FROM judged WHERE NOT stays
