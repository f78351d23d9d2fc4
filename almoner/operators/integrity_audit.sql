-- Violations per declared key, required column and reference of the stored tables.
SELECT 'ngo' AS table_name, 'PRIMARY_KEY' AS check_name, 'ngo_id' AS column_name, (SELECT count(*) FROM ngo x WHERE x.ngo_id IS NULL OR x.ngo_id IN (SELECT ngo_id FROM ngo GROUP BY ngo_id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'staff' AS table_name, 'PRIMARY_KEY' AS check_name, 'staff_id' AS column_name, (SELECT count(*) FROM staff x WHERE x.staff_id IS NULL OR x.staff_id IN (SELECT staff_id FROM staff GROUP BY staff_id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'volunteer' AS table_name, 'PRIMARY_KEY' AS check_name, 'volunteer_id' AS column_name, (SELECT count(*) FROM volunteer x WHERE x.volunteer_id IS NULL OR x.volunteer_id IN (SELECT volunteer_id FROM volunteer GROUP BY volunteer_id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'donor' AS table_name, 'PRIMARY_KEY' AS check_name, 'donor_id' AS column_name, (SELECT count(*) FROM donor x WHERE x.donor_id IS NULL OR x.donor_id IN (SELECT donor_id FROM donor GROUP BY donor_id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'projects' AS table_name, 'PRIMARY_KEY' AS check_name, 'project_id' AS column_name, (SELECT count(*) FROM projects x WHERE x.project_id IS NULL OR x.project_id IN (SELECT project_id FROM projects GROUP BY project_id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'donation' AS table_name, 'PRIMARY_KEY' AS check_name, 'donation_id' AS column_name, (SELECT count(*) FROM donation x WHERE x.donation_id IS NULL OR x.donation_id IN (SELECT donation_id FROM donation GROUP BY donation_id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'ngo_events' AS table_name, 'PRIMARY_KEY' AS check_name, 'event_id' AS column_name, (SELECT count(*) FROM ngo_events x WHERE x.event_id IS NULL OR x.event_id IN (SELECT event_id FROM ngo_events GROUP BY event_id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'event_tasks' AS table_name, 'PRIMARY_KEY' AS check_name, 'task_id' AS column_name, (SELECT count(*) FROM event_tasks x WHERE x.task_id IS NULL OR x.task_id IN (SELECT task_id FROM event_tasks GROUP BY task_id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'event_volunteers' AS table_name, 'PRIMARY_KEY' AS check_name, 'ev_id' AS column_name, (SELECT count(*) FROM event_volunteers x WHERE x.ev_id IS NULL OR x.ev_id IN (SELECT ev_id FROM event_volunteers GROUP BY ev_id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'expenses' AS table_name, 'PRIMARY_KEY' AS check_name, 'expense_id' AS column_name, (SELECT count(*) FROM expenses x WHERE x.expense_id IS NULL OR x.expense_id IN (SELECT expense_id FROM expenses GROUP BY expense_id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'ngo', 'NOT_NULL', 'name', (SELECT count(*) FROM ngo WHERE name IS NULL)
UNION ALL
SELECT 'staff', 'NOT_NULL', 'ngo_id', (SELECT count(*) FROM staff WHERE ngo_id IS NULL)
UNION ALL
SELECT 'staff', 'NOT_NULL', 'first_name', (SELECT count(*) FROM staff WHERE first_name IS NULL)
UNION ALL
SELECT 'staff', 'NOT_NULL', 'last_name', (SELECT count(*) FROM staff WHERE last_name IS NULL)
UNION ALL
SELECT 'volunteer', 'NOT_NULL', 'first_name', (SELECT count(*) FROM volunteer WHERE first_name IS NULL)
UNION ALL
SELECT 'volunteer', 'NOT_NULL', 'last_name', (SELECT count(*) FROM volunteer WHERE last_name IS NULL)
UNION ALL
SELECT 'donor', 'NOT_NULL', 'name', (SELECT count(*) FROM donor WHERE name IS NULL)
UNION ALL
SELECT 'projects', 'NOT_NULL', 'ngo_id', (SELECT count(*) FROM projects WHERE ngo_id IS NULL)
UNION ALL
SELECT 'projects', 'NOT_NULL', 'staff_id', (SELECT count(*) FROM projects WHERE staff_id IS NULL)
UNION ALL
SELECT 'projects', 'NOT_NULL', 'name', (SELECT count(*) FROM projects WHERE name IS NULL)
UNION ALL
SELECT 'donation', 'NOT_NULL', 'donor_id', (SELECT count(*) FROM donation WHERE donor_id IS NULL)
UNION ALL
SELECT 'donation', 'NOT_NULL', 'project_id', (SELECT count(*) FROM donation WHERE project_id IS NULL)
UNION ALL
SELECT 'ngo_events', 'NOT_NULL', 'project_id', (SELECT count(*) FROM ngo_events WHERE project_id IS NULL)
UNION ALL
SELECT 'ngo_events', 'NOT_NULL', 'name', (SELECT count(*) FROM ngo_events WHERE name IS NULL)
UNION ALL
SELECT 'event_tasks', 'NOT_NULL', 'event_id', (SELECT count(*) FROM event_tasks WHERE event_id IS NULL)
UNION ALL
SELECT 'event_tasks', 'NOT_NULL', 'task_name', (SELECT count(*) FROM event_tasks WHERE task_name IS NULL)
UNION ALL
SELECT 'event_volunteers', 'NOT_NULL', 'event_id', (SELECT count(*) FROM event_volunteers WHERE event_id IS NULL)
UNION ALL
SELECT 'event_volunteers', 'NOT_NULL', 'volunteer_id', (SELECT count(*) FROM event_volunteers WHERE volunteer_id IS NULL)
UNION ALL
SELECT 'expenses', 'NOT_NULL', 'project_id', (SELECT count(*) FROM expenses WHERE project_id IS NULL)
UNION ALL
SELECT 'expenses', 'NOT_NULL', 'staff_id', (SELECT count(*) FROM expenses WHERE staff_id IS NULL)
UNION ALL
SELECT 'staff', 'FOREIGN_KEY', 'ngo_id', (SELECT count(*) FROM staff x WHERE x.ngo_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ngo y WHERE y.ngo_id = x.ngo_id))
UNION ALL
SELECT 'projects', 'FOREIGN_KEY', 'ngo_id', (SELECT count(*) FROM projects x WHERE x.ngo_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ngo y WHERE y.ngo_id = x.ngo_id))
UNION ALL
SELECT 'projects', 'FOREIGN_KEY', 'staff_id', (SELECT count(*) FROM projects x WHERE x.staff_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staff y WHERE y.staff_id = x.staff_id))
UNION ALL
SELECT 'donation', 'FOREIGN_KEY', 'donor_id', (SELECT count(*) FROM donation x WHERE x.donor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM donor y WHERE y.donor_id = x.donor_id))
UNION ALL
SELECT 'donation', 'FOREIGN_KEY', 'project_id', (SELECT count(*) FROM donation x WHERE x.project_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM projects y WHERE y.project_id = x.project_id))
UNION ALL
SELECT 'ngo_events', 'FOREIGN_KEY', 'project_id', (SELECT count(*) FROM ngo_events x WHERE x.project_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM projects y WHERE y.project_id = x.project_id))
UNION ALL
SELECT 'event_tasks', 'FOREIGN_KEY', 'event_id', (SELECT count(*) FROM event_tasks x WHERE x.event_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ngo_events y WHERE y.event_id = x.event_id))
UNION ALL
SELECT 'event_volunteers', 'FOREIGN_KEY', 'event_id', (SELECT count(*) FROM event_volunteers x WHERE x.event_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ngo_events y WHERE y.event_id = x.event_id))
UNION ALL
SELECT 'event_volunteers', 'FOREIGN_KEY', 'volunteer_id', (SELECT count(*) FROM event_volunteers x WHERE x.volunteer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM volunteer y WHERE y.volunteer_id = x.volunteer_id))
UNION ALL
SELECT 'expenses', 'FOREIGN_KEY', 'project_id', (SELECT count(*) FROM expenses x WHERE x.project_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM projects y WHERE y.project_id = x.project_id))
UNION ALL
SELECT 'expenses', 'FOREIGN_KEY', 'staff_id', (SELECT count(*) FROM expenses x WHERE x.staff_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staff y WHERE y.staff_id = x.staff_id))
