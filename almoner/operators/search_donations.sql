-- Donation browse page: Credit Card, RECEIVED, during 2024.
SELECT d.donation_id, d.donor_id, o.name AS donor_name, d.project_id, d.donation_date, d.amount,
       d.payment_method, d.status
FROM donation d LEFT JOIN donor o ON o.donor_id = d.donor_id
WHERE d.payment_method = 'Credit Card' AND d.status = 'RECEIVED'
  AND d.donation_date >= TIMESTAMP '2024-01-01' AND d.donation_date < TIMESTAMP '2025-01-01'
ORDER BY d.donation_date DESC, d.donation_id
