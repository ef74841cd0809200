SELECT age, count(*) AS patient_count
FROM patients
GROUP BY ALL
ORDER BY patient_count, age NULLS FIRST
LIMIT 5
