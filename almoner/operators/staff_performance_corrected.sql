-- Staff fundraising with each project and donation counted once.
WITH pd AS (
    SELECT project_id, sum(amount) AS donated FROM donation GROUP BY project_id
), ps AS (
    SELECT p.staff_id, count(*) AS projects_managed, sum(p.budget) AS budget, sum(pd.donated) AS raised
    FROM projects p LEFT JOIN pd ON pd.project_id = p.project_id GROUP BY p.staff_id
), a AS (
    SELECT s.staff_id, s.first_name || ' ' || s.last_name AS staff_name, s.role, n.name AS ngo_name,
           coalesce(ps.projects_managed, 0) AS projects_managed, coalesce(ps.budget, 0) AS total_budget_managed,
           coalesce(ps.raised, 0) AS total_donations_raised
    FROM staff s JOIN ngo n ON n.ngo_id = s.ngo_id LEFT JOIN ps ON ps.staff_id = s.staff_id
)
SELECT *, dense_rank() OVER (ORDER BY total_donations_raised DESC) AS fundraising_rank
FROM a ORDER BY fundraising_rank, staff_id
