-- uses: named_activities
SELECT * FROM named_activities WHERE patient_id IN (SELECT idpaciente FROM patient_sheet)
