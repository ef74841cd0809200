-- uses: patient_visits
SELECT * EXCLUDE (visit_no) FROM patient_visits
