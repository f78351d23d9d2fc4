-- Monthly donation totals with running yearly sum, moving average and growth.
WITH monthly AS (
    SELECT strftime(donation_date, '%Y') AS yr, strftime(donation_date, '%m') AS mo,
           sum(amount) AS monthly_total, count(*) AS donation_count
    FROM donation GROUP BY 1, 2
), w AS (
    SELECT *,
           sum(monthly_total) OVER (PARTITION BY yr ORDER BY mo NULLS LAST
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_yearly,
           sum(monthly_total) OVER (ORDER BY yr NULLS LAST, mo NULLS LAST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s3,
           count(monthly_total) OVER (ORDER BY yr NULLS LAST, mo NULLS LAST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS n3,
           lag(monthly_total) OVER (ORDER BY yr NULLS LAST, mo NULLS LAST) AS prev
    FROM monthly
)
SELECT yr, mo, monthly_total, donation_count, cumulative_yearly,
       CASE WHEN (CAST(n3 AS HUGEINT)) <> 0 THEN CAST(sign(CAST((s3) * 100 AS HUGEINT)) * sign(CAST(n3 AS HUGEINT)) * ((2 * abs(CAST((s3) * 100 AS HUGEINT)) + abs(CAST(n3 AS HUGEINT))) // (2 * abs(CAST(n3 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS moving_avg_3mo,
       CASE WHEN prev IS NOT NULL THEN CASE WHEN (CAST((prev) * 100 AS HUGEINT)) <> 0 THEN CAST(sign(CAST((monthly_total - prev) * 100 AS HUGEINT) * 10000) * sign(CAST((prev) * 100 AS HUGEINT)) * ((2 * abs(CAST((monthly_total - prev) * 100 AS HUGEINT) * 10000) + abs(CAST((prev) * 100 AS HUGEINT))) // (2 * abs(CAST((prev) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END END AS growth_rate_pct
FROM w
ORDER BY yr NULLS LAST, mo NULLS LAST
