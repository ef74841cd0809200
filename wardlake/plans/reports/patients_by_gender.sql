SELECT gender, count(*) AS patient_count FROM patients GROUP BY ALL
