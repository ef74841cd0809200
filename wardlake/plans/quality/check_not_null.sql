SELECT 'patients' AS table_name, patient_id AS row_id, 'age' AS column_name
FROM patients WHERE age IS NULL
UNION ALL SELECT 'patients', patient_id, 'gender' FROM patients WHERE gender IS NULL
UNION ALL SELECT 'rooms', room_id, 'room_name' FROM rooms WHERE room_name IS NULL
UNION ALL SELECT 'activity_log', log_id, 'patient_id' FROM activity_log WHERE patient_id IS NULL
UNION ALL SELECT 'activity_log', log_id, 'room_id' FROM activity_log WHERE room_id IS NULL
UNION ALL SELECT 'activity_log', log_id, 'event_ts' FROM activity_log WHERE event_ts IS NULL
UNION ALL SELECT 'activity_log', log_id, 'activity' FROM activity_log WHERE activity IS NULL
UNION ALL SELECT 'room_log', log_id, 'room_id' FROM room_log WHERE room_id IS NULL
UNION ALL SELECT 'room_log', log_id, 'event_ts' FROM room_log WHERE event_ts IS NULL
UNION ALL SELECT 'room_log', log_id, 'status' FROM room_log WHERE status IS NULL
