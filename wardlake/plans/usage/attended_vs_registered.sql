-- uses: banded_patients
SELECT age_band, gender, count(DISTINCT p.patient_id) AS registered_count,
       count(DISTINCT a.patient_id) AS attended_count, count(log_id) AS activity_count,
       attended_count / registered_count AS attended_share
FROM banded_patients p LEFT JOIN activity_log a ON p.patient_id = a.patient_id
GROUP BY age_band, gender
