-- Volunteer registrations per year with running count and share.
WITH y AS (
    SELECT strftime(registration_date, '%Y') AS cohort_year, count(*) AS volunteers_registered
    FROM volunteer GROUP BY 1
), w AS (
    SELECT *, sum(volunteers_registered) OVER (ORDER BY cohort_year NULLS LAST
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_volunteers,
           sum(volunteers_registered) OVER () AS everyone
    FROM y
)
SELECT cohort_year, volunteers_registered, CAST(cumulative_volunteers AS BIGINT) AS cumulative_volunteers,
       CASE WHEN (CAST(everyone AS HUGEINT)) <> 0 THEN CAST(sign(CAST(volunteers_registered AS HUGEINT) * 10000) * sign(CAST(everyone AS HUGEINT)) * ((2 * abs(CAST(volunteers_registered AS HUGEINT) * 10000) + abs(CAST(everyone AS HUGEINT))) // (2 * abs(CAST(everyone AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01 END AS pct_of_total
FROM w ORDER BY cohort_year NULLS LAST
