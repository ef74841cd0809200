-- uses: named_activities
WITH histories AS (
  SELECT patient_id,
         list(struct_pack(event_ts, activity, room := struct_pack(room_id, room_name))
              ORDER BY log_id) AS activities
  FROM named_activities
  GROUP BY patient_id
)
SELECT patient_id, age, gender, coalesce(activities, []) AS activities
FROM patients LEFT JOIN histories USING (patient_id)
