-- Donors whose latest dated gift is more than a year before 2025-12-31.
WITH d AS (
    SELECT donor_id, max(donation_date) AS last_gift_date, count(*) AS gifts, sum(amount) AS lifetime_total
    FROM donation GROUP BY donor_id
)
SELECT d.donor_id, o.name, o.donor_type, d.last_gift_date,
       datediff('day', CAST(d.last_gift_date AS DATE), DATE '2025-12-31') AS days_since_last_gift,
       d.gifts, d.lifetime_total
FROM d JOIN donor o ON o.donor_id = d.donor_id
WHERE d.last_gift_date IS NOT NULL AND datediff('day', CAST(d.last_gift_date AS DATE), DATE '2025-12-31') > 365
ORDER BY d.lifetime_total DESC NULLS LAST, d.donor_id
