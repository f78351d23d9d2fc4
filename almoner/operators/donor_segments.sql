-- Retention category, value tier and Pareto segment per giving donor.
WITH t AS (
    SELECT d.donor_id, count(*) AS gifts, sum(d.amount) AS total
    FROM donation d JOIN donor o ON o.donor_id = d.donor_id GROUP BY d.donor_id
), g AS (SELECT sum(total) AS grand FROM t),
r AS (
    SELECT t.*, CASE WHEN total IS NOT NULL THEN (SELECT sum(u.total) FROM t u WHERE u.total >= t.total) END AS running
    FROM t
)
SELECT donor_id, gifts, total,
       CASE WHEN gifts = 1 THEN 'ONE-TIME' WHEN gifts <= 5 THEN 'REGULAR' ELSE 'LOYAL' END AS category,
       CASE WHEN total >= 5000000 THEN 'PLATINUM' WHEN total >= 1000000 THEN 'GOLD'
            WHEN total >= 500000 THEN 'SILVER' ELSE 'BRONZE' END AS tier,
       CASE WHEN CASE WHEN (CAST((g.grand) * 100 AS HUGEINT)) <> 0 THEN CAST(sign(CAST((running) * 100 AS HUGEINT) * 10000) * sign(CAST((g.grand) * 100 AS HUGEINT)) * ((2 * abs(CAST((running) * 100 AS HUGEINT) * 10000) + abs(CAST((g.grand) * 100 AS HUGEINT))) // (2 * abs(CAST((g.grand) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END <= 80 THEN 'TOP 80%' ELSE 'LONG TAIL' END AS pareto_segment
FROM r, g
