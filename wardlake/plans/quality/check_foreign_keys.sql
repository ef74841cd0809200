-- uses: delivered_log_rows
SELECT sheet, src_row, 'idpaciente' AS column_name, patient_id AS missing_id
FROM delivered_log_rows
ANTI JOIN patients USING (patient_id)
ANTI JOIN (SELECT idpaciente AS patient_id FROM patient_sheet) USING (patient_id)
WHERE patient_id IS NOT NULL
UNION ALL
SELECT sheet, src_row, 'idhabitacion', room_id
FROM delivered_log_rows
ANTI JOIN rooms USING (room_id)
ANTI JOIN (SELECT idhabitacion AS room_id FROM room_sheet) USING (room_id)
WHERE room_id IS NOT NULL
