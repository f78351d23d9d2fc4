-- Donation table as a batch of inserts with the status and date defaults.
SELECT donation_id,
       coalesce(status, CASE WHEN amount >= 1000000 THEN 'MAJOR' ELSE 'RECEIVED' END) AS status,
       coalesce(donation_date, TIMESTAMP '2026-01-01 00:00:00') AS donation_date
FROM donation
