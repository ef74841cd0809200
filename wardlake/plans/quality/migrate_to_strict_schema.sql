WITH judged_patients AS (
  SELECT 'patients' AS table_name, patient_id AS row_id,
         CASE WHEN age IS NULL OR gender IS NULL THEN 'null_value'
              WHEN length(gender) > 20 THEN 'too_long' END AS reason
  FROM patients
), judged_rooms AS (
  SELECT 'rooms' AS table_name, room_id AS row_id,
         CASE WHEN room_name IS NULL THEN 'null_value'
              WHEN length(room_name) > 100 THEN 'too_long' END AS reason
  FROM rooms
), kept_patients AS (
  SELECT row_id FROM judged_patients WHERE reason IS NULL
), kept_rooms AS (
  SELECT row_id FROM judged_rooms WHERE reason IS NULL
), judged AS (
  FROM judged_patients
  UNION ALL
  FROM judged_rooms
  UNION ALL
  SELECT 'activity_log', log_id,
         CASE WHEN patient_id IS NULL OR room_id IS NULL OR event_ts IS NULL OR activity IS NULL
                THEN 'null_value'
              WHEN length(activity) > 255 THEN 'too_long'
              WHEN patient_id NOT IN (FROM kept_patients) THEN 'missing_patient'
              WHEN room_id NOT IN (FROM kept_rooms) THEN 'missing_room' END
  FROM activity_log
  UNION ALL
  SELECT 'room_log', log_id,
         CASE WHEN room_id IS NULL OR event_ts IS NULL OR status IS NULL THEN 'null_value'
              WHEN length(status) > 100 THEN 'too_long'
              WHEN room_id NOT IN (FROM kept_rooms) THEN 'missing_room' END
  FROM room_log
)
SELECT * FROM judged WHERE reason IS NOT NULL
