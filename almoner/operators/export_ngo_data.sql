-- Rows of each table that concern an NGO, counted by key.
WITH p AS (SELECT n.ngo_id AS package, q.* FROM projects q JOIN (SELECT DISTINCT ngo_id FROM ngo) n USING (ngo_id)),
own AS (SELECT DISTINCT package, project_id FROM p),
d AS (SELECT own.package, x.* FROM donation x JOIN own USING (project_id)),
x AS (SELECT own.package, y.* FROM expenses y JOIN own USING (project_id)),
e AS (SELECT own.package, y.* FROM ngo_events y JOIN own USING (project_id)),
held AS (SELECT DISTINCT package, event_id FROM e),
s AS (SELECT held.package, y.* FROM event_volunteers y JOIN held USING (event_id)),
crew AS (
    SELECT package, staff_id FROM p UNION SELECT package, staff_id FROM x
    UNION SELECT ngo_id, staff_id FROM staff WHERE ngo_id IN (SELECT ngo_id FROM ngo)
),
counts AS (
    SELECT ngo_id AS package, 'ngo' AS table_name, count(*) AS n FROM ngo GROUP BY 1
    UNION ALL SELECT package, 'projects', count(*) FROM p GROUP BY 1
    UNION ALL SELECT package, 'donation', count(*) FROM d GROUP BY 1
    UNION ALL SELECT package, 'expenses', count(*) FROM x GROUP BY 1
    UNION ALL SELECT package, 'ngo_events', count(*) FROM e GROUP BY 1
    UNION ALL SELECT package, 'event_volunteers', count(*) FROM s GROUP BY 1
    UNION ALL SELECT package, 'event_tasks', count(*) FROM event_tasks JOIN held USING (event_id) GROUP BY 1
    UNION ALL SELECT package, 'donor', count(*) FROM donor JOIN (SELECT DISTINCT package, donor_id FROM d) USING (donor_id) GROUP BY 1
    UNION ALL SELECT package, 'volunteer', count(*) FROM volunteer JOIN (SELECT DISTINCT package, volunteer_id FROM s) USING (volunteer_id) GROUP BY 1
    UNION ALL SELECT package, 'staff', count(*) FROM staff JOIN crew USING (staff_id) GROUP BY 1
)
SELECT i.ngo_id, m.table_name, coalesce(c.n, 0) AS row_count
FROM (SELECT DISTINCT ngo_id FROM ngo WHERE ngo_id IS NOT NULL) i
CROSS JOIN (SELECT unnest(['ngo', 'staff', 'volunteer', 'donor', 'projects', 'donation', 'ngo_events', 'event_tasks',
                           'event_volunteers', 'expenses']) AS table_name) m
LEFT JOIN counts c ON c.package = i.ngo_id AND c.table_name = m.table_name
