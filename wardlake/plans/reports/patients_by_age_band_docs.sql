SELECT CASE WHEN age BETWEEN 18 AND 60 THEN 'Mediana edad'
            WHEN age > 60 THEN 'Geriátrico'
            ELSE 'Pediátrico' END AS age_band,
       count(*) AS patient_count
FROM patient_docs
GROUP BY ALL
