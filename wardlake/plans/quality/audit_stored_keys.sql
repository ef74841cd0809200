WITH checked AS (
  SELECT 'patients' AS table_name, 'patient_id' AS column_name,
         patient_id IS NULL OR count(*) OVER (PARTITION BY patient_id) > 1 AS broken
  FROM patients
  UNION ALL
  SELECT 'rooms', 'room_id', room_id IS NULL OR count(*) OVER (PARTITION BY room_id) > 1
  FROM rooms
  UNION ALL
  SELECT 'activity_log', 'log_id', log_id IS NULL OR count(*) OVER (PARTITION BY log_id) > 1
  FROM activity_log
  UNION ALL
  SELECT 'room_log', 'log_id', log_id IS NULL OR count(*) OVER (PARTITION BY log_id) > 1
  FROM room_log
  UNION ALL
  SELECT 'activity_log', 'patient_id',
         patient_id IS NOT NULL AND NOT EXISTS (FROM patients p WHERE p.patient_id = l.patient_id)
  FROM activity_log l
  UNION ALL
  SELECT 'activity_log', 'room_id',
         room_id IS NOT NULL AND NOT EXISTS (FROM rooms p WHERE p.room_id = l.room_id)
  FROM activity_log l
  UNION ALL
  SELECT 'room_log', 'room_id',
         room_id IS NOT NULL AND NOT EXISTS (FROM rooms p WHERE p.room_id = l.room_id)
  FROM room_log l
), declared (table_name, column_name, refers_to) AS (
  VALUES ('patients', 'patient_id', NULL), ('rooms', 'room_id', NULL),
         ('activity_log', 'log_id', NULL), ('room_log', 'log_id', NULL),
         ('activity_log', 'patient_id', 'patients'), ('activity_log', 'room_id', 'rooms'),
         ('room_log', 'room_id', 'rooms')
)
SELECT table_name, column_name, refers_to, count(broken) AS checked_rows,
       count(*) FILTER (broken) AS broken_rows
FROM declared LEFT JOIN checked USING (table_name, column_name)
GROUP BY ALL
