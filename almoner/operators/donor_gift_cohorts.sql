-- Donors by the year of their first dated gift, and how many of them gave in each year since.
WITH years AS (
    SELECT DISTINCT donor_id, CAST(year(donation_date) AS INTEGER) AS gift_year
    FROM donation WHERE donor_id IS NOT NULL AND donation_date IS NOT NULL
), firsts AS (
    SELECT donor_id, min(gift_year) AS cohort_year FROM years GROUP BY donor_id
), grid AS (
    SELECT f.cohort_year, y.gift_year, count(*) AS active_donors
    FROM years y JOIN firsts f ON f.donor_id = y.donor_id GROUP BY f.cohort_year, y.gift_year
), size AS (
    SELECT cohort_year, count(*) AS cohort_donors FROM firsts GROUP BY cohort_year
)
SELECT g.cohort_year, g.gift_year, g.gift_year - g.cohort_year AS years_since, s.cohort_donors, g.active_donors,
       CAST((2 * CAST(g.active_donors AS HUGEINT) * 10000 + s.cohort_donors) // (2 * CAST(s.cohort_donors AS HUGEINT))
            AS DECIMAL(38,0)) * 0.01 AS retention_pct
FROM grid g JOIN size s ON s.cohort_year = g.cohort_year
ORDER BY g.cohort_year, g.gift_year
