-- uses: unwind_patient_docs
WITH first_mentions AS (
  SELECT * FROM unwind_patient_docs
  QUALIFY row_number() OVER (PARTITION BY patient_id, room_id ORDER BY entry_no) = 1
)
SELECT room_id, min(room_name) AS room_name, count(*) AS patient_count
FROM first_mentions
GROUP BY room_id
ORDER BY patient_count DESC, room_id NULLS FIRST
