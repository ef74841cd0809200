-- uses: unwind_patient_docs
WITH people AS (
  SELECT patient_id, age, gender, true AS is_stored FROM patients
  UNION ALL
  SELECT patient_id, age, gender, coalesce(length(gender) <= 20, true)
  FROM patient_docs ANTI JOIN patients USING (patient_id)
), logged AS (
  SELECT activity_log.*, date_trunc('second', event_ts) AS clock,
         CASE WHEN rooms.room_id IS NULL THEN 'Desconocida' ELSE room_name END AS room_name,
         row_number() OVER (
           PARTITION BY patient_id, clock, activity_log.room_id, activity ORDER BY log_id
         ) AS copy_no
  FROM activity_log LEFT JOIN rooms ON rooms.room_id = activity_log.room_id
), embedded AS (
  SELECT *, date_trunc('second', event_ts) AS clock,
         row_number() OVER (
           PARTITION BY patient_id, clock, room_id, activity ORDER BY entry_no
         ) AS copy_no
  FROM unwind_patient_docs
), paired AS (
  SELECT e.*, l.log_id
  FROM embedded e LEFT JOIN logged l
    ON e.patient_id = l.patient_id AND e.copy_no = l.copy_no
   AND e.clock IS NOT DISTINCT FROM l.clock AND e.room_id IS NOT DISTINCT FROM l.room_id
   AND e.activity IS NOT DISTINCT FROM l.activity
), entries AS (
  SELECT paired.*,
         CASE WHEN log_id IS NOT NULL THEN 'matched'
              WHEN is_stored AND (room_id IS NULL OR room_id IN (SELECT room_id FROM rooms))
                THEN 'to_tables'
              ELSE 'refused' END AS action
  FROM paired JOIN people USING (patient_id)
  UNION ALL BY NAME
  SELECT *, 'to_documents' AS action FROM logged ANTI JOIN paired USING (log_id)
), placed AS (
  SELECT *,
         row_number() OVER (PARTITION BY patient_id ORDER BY entry_no NULLS LAST, log_id) AS place,
         row_number() OVER (PARTITION BY action ORDER BY patient_id, entry_no)
           + (SELECT coalesce(max(log_id), 0) FROM activity_log) AS new_id
  FROM entries
)
SELECT patient_id, coalesce(place, 0) AS entry_no, age, gender, event_ts, activity, room_id,
       room_name, CASE WHEN action = 'to_tables' THEN new_id ELSE log_id END AS log_id, action
FROM people LEFT JOIN placed USING (patient_id)
