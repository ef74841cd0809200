WITH entries AS (
  SELECT patient_id, generate_subscripts(activities, 1) AS entry_no, unnest(activities) AS entry
  FROM patient_docs
)
SELECT patient_id, entry_no::INTEGER AS entry_no, entry.event_ts, entry.activity,
       entry.room.room_id, entry.room.room_name
FROM entries
