"""SQL access: the tables as temporary views and the scalar metrics as SQL functions.

After :func:`register`, analysts can write ``SELECT project_id,
get_project_donations(project_id) FROM projects``. Each function is a SQL
user-defined function whose body is a correlated scalar subquery; Catalyst
rewrites a call over many rows into one aggregate and a join, so calling it
on every row of a table is a set-based job, not a lookup per row. The
functions return the same values as the keyed metrics in
:mod:`almoner.operators`.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from almoner.sources.tables import TABLE_NAMES, Tables

# Scalar metrics as SQL functions; each body reads the views registered above it.
FUNCTIONS = {
    "get_project_donations": """
        (pid BIGINT) RETURNS DECIMAL(25,2)
        RETURN SELECT coalesce(sum(d.amount), 0) FROM donation d WHERE d.project_id = pid""",
    "get_volunteer_hours": """
        (vid BIGINT) RETURNS DECIMAL(16,2)
        RETURN SELECT coalesce(sum(ev.hours_volunteered), 0) FROM event_volunteers ev WHERE ev.volunteer_id = vid""",
    # Whole hundredths and an exact remainder, so that the rounding is right for totals of any size.
    "get_budget_utilization": """
        (pid BIGINT) RETURNS DECIMAL(38,2)
        RETURN coalesce((
            SELECT max(CAST(m.unit * (CAST((m.part - m.part % m.whole) / m.whole AS DECIMAL(32,0))
                                      + CASE WHEN 2 * (m.part % m.whole) >= m.whole THEN 1 ELSE 0 END) AS DECIMAL(38,2)))
            FROM (SELECT p.project_id, abs(nullif(p.budget, 0)) AS whole, abs(coalesce(x.spent, 0)) * 10000 AS part,
                         CASE WHEN (x.spent < 0) <> (p.budget < 0) THEN -0.01 ELSE 0.01 END AS unit
                  FROM projects p LEFT JOIN (SELECT project_id, sum(amount) AS spent FROM expenses GROUP BY project_id) x
                    ON x.project_id = p.project_id) m
            WHERE m.project_id = pid), 0)""",
    "get_project_balance": """
        (pid BIGINT) RETURNS DECIMAL(26,2)
        RETURN SELECT max(coalesce(d.donated, 0) - coalesce(x.spent, 0))
               FROM projects p
               LEFT JOIN (SELECT project_id, sum(amount) AS donated FROM donation GROUP BY project_id) d
                 ON d.project_id = p.project_id
               LEFT JOIN (SELECT project_id, sum(amount) AS spent FROM expenses GROUP BY project_id) x
                 ON x.project_id = p.project_id
               WHERE p.project_id = pid""",
    "get_ngo_total_raised": """
        (nid BIGINT) RETURNS DECIMAL(25,2)
        RETURN SELECT CASE WHEN count(n.ngo_id) > 0 THEN coalesce(sum(d.amount), 0) END
               FROM ngo n LEFT JOIN projects p ON p.ngo_id = n.ngo_id
               LEFT JOIN donation d ON d.project_id = p.project_id
               WHERE n.ngo_id = nid""",
    "get_ngo_volunteer_count": """
        (nid BIGINT) RETURNS BIGINT
        RETURN SELECT count(DISTINCT ev.volunteer_id)
               FROM event_volunteers ev JOIN ngo_events e ON e.event_id = ev.event_id
               JOIN projects p ON p.project_id = e.project_id
               WHERE p.ngo_id = nid""",
    "get_volunteer_status": """
        (vid BIGINT) RETURNS STRING
        RETURN SELECT CASE WHEN count(v.volunteer_id) = 0 THEN 'NOT FOUND'
                           WHEN coalesce(sum(ev.hours_volunteered), 0) >= 100 THEN 'EXPERT'
                           WHEN coalesce(sum(ev.hours_volunteered), 0) >= 50 THEN 'EXPERIENCED'
                           WHEN coalesce(sum(ev.hours_volunteered), 0) >= 10 THEN 'ACTIVE'
                           ELSE 'BEGINNER' END
               FROM volunteer v LEFT JOIN event_volunteers ev ON ev.volunteer_id = v.volunteer_id
               WHERE v.volunteer_id = vid""",
}

# Listings as table functions: ``SELECT * FROM get_event_roster(7)``, or joined LATERAL to a table of ids.
TABLE_FUNCTIONS = {
    "get_event_roster": """
        (eid BIGINT)
        RETURNS TABLE (event_id BIGINT, ev_id BIGINT, volunteer_id BIGINT, full_name STRING, skills STRING,
                       participation_status STRING, hours_volunteered DECIMAL(6,2))
        RETURN SELECT ev.event_id, ev.ev_id, ev.volunteer_id, concat_ws(' ', v.first_name, v.last_name), v.skills,
                      ev.participation_status, ev.hours_volunteered
               FROM event_volunteers ev JOIN volunteer v ON v.volunteer_id = ev.volunteer_id
               WHERE ev.event_id = eid""",
    # An NGO without staff, or an id that no NGO has, gets one row of zeros.
    "get_staff_payroll": """
        (nid BIGINT)
        RETURNS TABLE (ngo_id BIGINT, staff_id BIGINT, staff_name STRING, role STRING, salary DECIMAL(12,2),
                       total_staff BIGINT, total_payroll DECIMAL(22,2), avg_salary DECIMAL(22,2))
        RETURN SELECT k.id, s.staff_id, CASE WHEN s.staff_id IS NOT NULL THEN concat_ws(' ', s.first_name, s.last_name) END, s.role, s.salary,
                      coalesce(p.n, 0), coalesce(p.total, 0), round(p.total / p.n, 2)
               FROM (SELECT nid AS id) k LEFT JOIN staff s ON s.ngo_id = k.id
               LEFT JOIN (SELECT ngo_id, count(*) AS n, sum(coalesce(salary, 0)) AS total FROM staff GROUP BY ngo_id) p ON p.ngo_id = k.id""",
}


def register(spark: SparkSession, t: Tables, tables: tuple[str, ...] = TABLE_NAMES[:10]) -> None:
    """Register ``tables`` of the bundle as temporary views and the metric functions."""
    for name in tables:
        t[name].createOrReplaceTempView(name)
    for name, body in {**FUNCTIONS, **TABLE_FUNCTIONS}.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body}")
