-- Donation money per year and calendar quarter.
SELECT strftime(donation_date, '%Y') AS year,
       sum(CASE WHEN quarter(donation_date) = 1 THEN amount ELSE 0 END) AS q1,
       sum(CASE WHEN quarter(donation_date) = 2 THEN amount ELSE 0 END) AS q2,
       sum(CASE WHEN quarter(donation_date) = 3 THEN amount ELSE 0 END) AS q3,
       sum(CASE WHEN quarter(donation_date) = 4 THEN amount ELSE 0 END) AS q4,
       sum(amount) AS annual_total
FROM donation GROUP BY 1 ORDER BY 1 NULLS LAST
