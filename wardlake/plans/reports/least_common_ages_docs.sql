SELECT age, count(*) AS patient_count
FROM patient_docs
GROUP BY ALL
ORDER BY patient_count, age NULLS FIRST
LIMIT 5
