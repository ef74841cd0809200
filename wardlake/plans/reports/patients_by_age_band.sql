-- uses: banded_patients
SELECT age_band, count(*) AS patient_count FROM banded_patients GROUP BY ALL
