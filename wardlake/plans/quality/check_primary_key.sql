WITH pool AS (
  SELECT 'patients' AS target, idpaciente AS key_value, src_row FROM patient_sheet
  UNION ALL SELECT 'patients', patient_id, NULL FROM patients
  UNION ALL SELECT 'rooms', idhabitacion, src_row FROM room_sheet
  UNION ALL SELECT 'rooms', room_id, NULL FROM rooms
)
SELECT target, key_value, count(*) - count(src_row) AS stored_rows,
       count(src_row) AS delivered_rows, min(src_row) AS first_src_row
FROM pool
GROUP BY target, key_value
HAVING key_value IS NULL OR count(*) > 1
