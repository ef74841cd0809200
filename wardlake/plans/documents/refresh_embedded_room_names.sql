WITH entries AS (
  SELECT patient_id, generate_subscripts(activities, 1) AS entry_no, unnest(activities) AS entry
  FROM patient_docs
), refreshed AS (
  SELECT patient_id,
         list(CASE WHEN room_id IS NULL THEN entry
                   ELSE struct_pack(event_ts := entry.event_ts, activity := entry.activity,
                                    room := struct_pack(room_id, room_name)) END
              ORDER BY entry_no) AS activities,
         count(room_id) FILTER (room_name IS DISTINCT FROM entry.room.room_name) AS changed
  FROM entries LEFT JOIN rooms ON entry.room.room_id = room_id
  GROUP BY patient_id
)
SELECT patient_id, age, gender, coalesce(refreshed.activities, d.activities) AS activities,
       coalesce(changed, 0) AS changed_entries
FROM patient_docs d LEFT JOIN refreshed USING (patient_id)
