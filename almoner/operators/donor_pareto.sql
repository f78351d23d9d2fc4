-- Pareto view of giving donors; tied totals share the running total.
WITH t AS (
    SELECT d.donor_id, o.name, o.donor_type, sum(d.amount) AS total_donated
    FROM donation d JOIN donor o ON o.donor_id = d.donor_id GROUP BY d.donor_id, o.name, o.donor_type
), g AS (SELECT sum(total_donated) AS grand FROM t),
r AS (
    SELECT t.*, CASE WHEN total_donated IS NOT NULL THEN
           (SELECT sum(u.total_donated) FROM t u WHERE u.total_donated >= t.total_donated) END AS running_total
    FROM t
), p AS (SELECT r.*, CASE WHEN (CAST((g.grand) * 100 AS HUGEINT)) <> 0 THEN CAST(sign(CAST((running_total) * 100 AS HUGEINT) * 10000) * sign(CAST((g.grand) * 100 AS HUGEINT)) * ((2 * abs(CAST((running_total) * 100 AS HUGEINT) * 10000) + abs(CAST((g.grand) * 100 AS HUGEINT))) // (2 * abs(CAST((g.grand) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS cumulative_pct FROM r, g)
SELECT donor_id, name, donor_type, total_donated, running_total, cumulative_pct,
       CASE WHEN cumulative_pct <= 80 THEN 'TOP 80%' ELSE 'LONG TAIL' END AS pareto_segment
FROM p ORDER BY total_donated DESC NULLS FIRST, donor_id
