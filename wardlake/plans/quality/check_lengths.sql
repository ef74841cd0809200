WITH texts AS (
  SELECT 'patient_sheet' AS sheet, src_row, 'genero' AS column_name, genero AS content,
         20 AS max_chars, false AS strict_only
  FROM patient_sheet
  UNION ALL SELECT 'room_sheet', src_row, 'habitacion', habitacion, 100, false FROM room_sheet
  UNION ALL SELECT 'status_sheet', src_row, 'status', status, 100, true FROM status_sheet
  UNION ALL
  SELECT 'activity_sheet_1', src_row, 'actividad', actividad, 255, true FROM activity_sheet_1
  UNION ALL
  SELECT 'activity_sheet_2', src_row, 'actividad', actividad, 255, true FROM activity_sheet_2
)
SELECT sheet, src_row, column_name, length(content)::INTEGER AS char_count, max_chars, strict_only
FROM texts
WHERE length(content) > max_chars
