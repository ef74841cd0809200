-- uses: coerce_types, delivered_log_rows
WITH delivered AS (
  SELECT 'patient_sheet' AS sheet, src_row, patient_id, age, gender AS content, 20 AS max_chars,
         patient_id IS NULL OR age IS NULL AS lacks_value, false AS is_log
  FROM coerce_types
  UNION ALL BY NAME
  SELECT 'room_sheet' AS sheet, src_row, idhabitacion AS room_id, habitacion AS content,
         100 AS max_chars, idhabitacion IS NULL AS lacks_value, false AS is_log
  FROM room_sheet
  UNION ALL BY NAME
  SELECT *, if(sheet = 'status_sheet', 100, 255) AS max_chars, true AS is_log,
         room_id IS NULL OR event_ts IS NULL OR (patient_id IS NULL AND sheet <> 'status_sheet')
           AS lacks_value
  FROM delivered_log_rows
), checked AS (
  SELECT *, CASE WHEN lacks_value OR content IS NULL THEN 'null_value'
                 WHEN length(content) > max_chars THEN 'too_long' END AS fault
  FROM delivered
), parents AS (
  SELECT * FROM checked WHERE NOT is_log AND fault IS NULL
), judged AS (
  SELECT *,
         CASE WHEN fault IS NOT NULL THEN fault
              WHEN NOT is_log
               AND src_row > min(src_row) OVER (PARTITION BY patient_id, room_id, sheet, fault)
                THEN 'duplicate_key'
              WHEN patient_id IS NOT NULL
               AND patient_id NOT IN (SELECT patient_id FROM parents WHERE sheet = 'patient_sheet')
                THEN 'unknown_patient'
              WHEN room_id IS NOT NULL
               AND room_id NOT IN (SELECT room_id FROM parents WHERE sheet = 'room_sheet')
                THEN 'unknown_room'
              ELSE 'loaded' END AS outcome
  FROM checked
)
SELECT sheet, src_row, outcome,
       if(is_log, row_number() OVER (PARTITION BY is_log, max_chars ORDER BY sheet, src_row), NULL)
         AS log_id,
       patient_id, room_id, age, event_ts, content AS text_value
FROM judged WHERE outcome = 'loaded'
UNION ALL BY NAME
SELECT sheet, src_row, outcome FROM judged WHERE outcome <> 'loaded'
