-- uses: patients_per_room_docs
SELECT * FROM patients_per_room_docs ORDER BY patient_count DESC, room_id NULLS FIRST LIMIT 5
