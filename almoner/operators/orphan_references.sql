-- Stored rows whose reference names a missing parent row.
SELECT 'staff' AS table_name, 'ngo_id' AS column_name, c.staff_id AS row_id, c.ngo_id AS missing_id FROM staff c WHERE c.ngo_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ngo x WHERE x.ngo_id = c.ngo_id)
UNION ALL
SELECT 'projects' AS table_name, 'ngo_id' AS column_name, c.project_id AS row_id, c.ngo_id AS missing_id FROM projects c WHERE c.ngo_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ngo x WHERE x.ngo_id = c.ngo_id)
UNION ALL
SELECT 'projects' AS table_name, 'staff_id' AS column_name, c.project_id AS row_id, c.staff_id AS missing_id FROM projects c WHERE c.staff_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staff x WHERE x.staff_id = c.staff_id)
UNION ALL
SELECT 'expenses' AS table_name, 'staff_id' AS column_name, c.expense_id AS row_id, c.staff_id AS missing_id FROM expenses c WHERE c.staff_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staff x WHERE x.staff_id = c.staff_id)
UNION ALL
SELECT 'donation' AS table_name, 'donor_id' AS column_name, c.donation_id AS row_id, c.donor_id AS missing_id FROM donation c WHERE c.donor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM donor x WHERE x.donor_id = c.donor_id)
UNION ALL
SELECT 'donation' AS table_name, 'project_id' AS column_name, c.donation_id AS row_id, c.project_id AS missing_id FROM donation c WHERE c.project_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM projects x WHERE x.project_id = c.project_id)
UNION ALL
SELECT 'ngo_events' AS table_name, 'project_id' AS column_name, c.event_id AS row_id, c.project_id AS missing_id FROM ngo_events c WHERE c.project_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM projects x WHERE x.project_id = c.project_id)
UNION ALL
SELECT 'expenses' AS table_name, 'project_id' AS column_name, c.expense_id AS row_id, c.project_id AS missing_id FROM expenses c WHERE c.project_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM projects x WHERE x.project_id = c.project_id)
UNION ALL
SELECT 'event_tasks' AS table_name, 'event_id' AS column_name, c.task_id AS row_id, c.event_id AS missing_id FROM event_tasks c WHERE c.event_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ngo_events x WHERE x.event_id = c.event_id)
UNION ALL
SELECT 'event_volunteers' AS table_name, 'event_id' AS column_name, c.ev_id AS row_id, c.event_id AS missing_id FROM event_volunteers c WHERE c.event_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ngo_events x WHERE x.event_id = c.event_id)
UNION ALL
SELECT 'event_volunteers' AS table_name, 'volunteer_id' AS column_name, c.ev_id AS row_id, c.volunteer_id AS missing_id FROM event_volunteers c WHERE c.volunteer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM volunteer x WHERE x.volunteer_id = c.volunteer_id)
