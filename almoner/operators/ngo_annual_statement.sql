WITH years AS (
    SELECT p.ngo_id, year(d.donation_date) AS year FROM donation d JOIN projects p USING (project_id) WHERE d.donation_date IS NOT NULL
    UNION SELECT p.ngo_id, year(x.expense_date) FROM expenses x JOIN projects p USING (project_id) WHERE x.expense_date IS NOT NULL
    UNION SELECT p.ngo_id, year(e.event_date) FROM ngo_events e JOIN projects p USING (project_id) WHERE e.event_date IS NOT NULL
), given AS (
    SELECT p.ngo_id, year(d.donation_date) AS year, sum(d.amount) AS raised FROM donation d JOIN projects p USING (project_id) GROUP BY ALL
), used AS (
    SELECT p.ngo_id, year(x.expense_date) AS year, sum(x.amount) AS spent FROM expenses x JOIN projects p USING (project_id) GROUP BY ALL
), met AS (
    SELECT p.ngo_id, year(e.event_date) AS year, count(DISTINCT e.event_id) AS events_held,
           count(DISTINCT v.volunteer_id) AS volunteers, sum(v.hours_volunteered) AS hours
    FROM ngo_events e JOIN projects p USING (project_id) LEFT JOIN event_volunteers v ON v.event_id = e.event_id GROUP BY ALL
)
SELECT y.ngo_id, y.year, coalesce(g.raised, 0) AS raised, coalesce(u.spent, 0) AS spent,
       (SELECT coalesce(sum(raised), 0) FROM given g2 WHERE g2.ngo_id = y.ngo_id AND g2.year <= y.year)
       - (SELECT coalesce(sum(spent), 0) FROM used u2 WHERE u2.ngo_id = y.ngo_id AND u2.year <= y.year) AS balance,
       coalesce(m.events_held, 0) AS events_held, coalesce(m.volunteers, 0) AS volunteers, coalesce(m.hours, 0) AS hours
FROM years y JOIN ngo n ON n.ngo_id = y.ngo_id
LEFT JOIN given g ON g.ngo_id = y.ngo_id AND g.year = y.year
LEFT JOIN used u ON u.ngo_id = y.ngo_id AND u.year = y.year
LEFT JOIN met m ON m.ngo_id = y.ngo_id AND m.year = y.year
