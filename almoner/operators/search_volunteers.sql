-- Volunteer browse page: skills Medical, availability Weekends, name containing ka.
SELECT volunteer_id, first_name, last_name, skills, availability, registration_date
FROM volunteer
WHERE lower(trim(skills)) = 'medical' AND availability = 'Weekends'
  AND (contains(lower(first_name), 'ka') OR contains(lower(last_name), 'ka'))
ORDER BY last_name, first_name, volunteer_id
