SELECT min(gender) AS gender, count(*) AS patient_count
FROM patients
GROUP BY lower(strip_accents(gender))
