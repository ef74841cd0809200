-- uses: load_activity_log
WITH candidates AS (
  SELECT patient_id, room_id, event_ts, activity, min(log_id) AS first_copy, count(*) AS copies
  FROM load_activity_log
  GROUP BY ALL
)
SELECT (SELECT coalesce(max(log_id), 0) FROM activity_log)
         + row_number() OVER (ORDER BY first_copy) AS log_id,
       * EXCLUDE (first_copy)
FROM candidates c
ANTI JOIN activity_log s
  ON c.patient_id IS NOT DISTINCT FROM s.patient_id AND c.room_id IS NOT DISTINCT FROM s.room_id
 AND c.event_ts IS NOT DISTINCT FROM s.event_ts AND c.activity IS NOT DISTINCT FROM s.activity
