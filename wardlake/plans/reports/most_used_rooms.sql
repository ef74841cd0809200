-- uses: patients_per_room
SELECT * FROM patients_per_room ORDER BY patient_count DESC, room_id NULLS FIRST LIMIT 5
