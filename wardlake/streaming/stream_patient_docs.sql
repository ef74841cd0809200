-- uses: nest_patients
SELECT * FROM nest_patients
