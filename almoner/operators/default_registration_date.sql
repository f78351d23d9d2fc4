-- Volunteer table as a batch of inserts with the registration default.
SELECT volunteer_id, coalesce(registration_date, TIMESTAMP '2026-01-01 00:00:00') AS registration_date FROM volunteer
