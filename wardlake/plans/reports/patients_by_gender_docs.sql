SELECT gender, count(*) AS patient_count FROM patient_docs GROUP BY ALL
