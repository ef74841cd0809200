-- The stored patients with their age band.
SELECT *,
       CASE WHEN age BETWEEN 18 AND 60 THEN 'Mediana edad'
            WHEN age > 60 OR age IS NULL THEN 'Geriátrico'
            ELSE 'Pediátrico' END AS age_band
FROM patients
