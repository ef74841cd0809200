-- uses: judged_log_rows, numbered_log_rows
WITH parent_rows AS (
  SELECT 'patient_sheet' AS sheet, src_row, idpaciente AS id,
         coalesce(length(genero) > 20, false) AS too_long,
         idpaciente IN (SELECT patient_id FROM patients) AS is_stored
  FROM patient_sheet
  UNION ALL
  SELECT 'room_sheet', src_row, idhabitacion, coalesce(length(habitacion) > 100, false),
         idhabitacion IN (SELECT room_id FROM rooms)
  FROM room_sheet
), judged_parents AS (
  SELECT *,
         CASE WHEN id IS NULL THEN 'null_key'
              WHEN too_long THEN 'too_long'
              WHEN is_stored OR src_row > min(src_row) OVER (PARTITION BY sheet, id, too_long)
                THEN 'duplicate_key'
              ELSE 'loaded' END AS outcome
  FROM parent_rows
)
SELECT sheet, src_row, outcome, CASE WHEN outcome = 'loaded' THEN id END AS stored_id
FROM judged_parents
UNION ALL
SELECT sheet, src_row, outcome, NULL FROM judged_log_rows WHERE outcome <> 'loaded'
UNION ALL
SELECT sheet, src_row, outcome, log_id FROM numbered_log_rows
