-- uses: patients_by_age_band, patients_by_gender, busiest_day
-- uses: most_common_ages, least_common_ages
-- uses: patients_per_room, most_used_rooms, least_used_rooms
SELECT 'rooms' AS report, room_id::VARCHAR AS item, room_name, patient_count
FROM patients_per_room
UNION ALL SELECT 'top_rooms', room_id::VARCHAR, room_name, patient_count FROM most_used_rooms
UNION ALL
SELECT 'bottom_rooms', room_id::VARCHAR, room_name, patient_count FROM least_used_rooms
UNION ALL SELECT 'age_bands', age_band, NULL, patient_count FROM patients_by_age_band
UNION ALL SELECT 'genders', gender, NULL, patient_count FROM patients_by_gender
UNION ALL SELECT 'top_ages', age::VARCHAR, NULL, patient_count FROM most_common_ages
UNION ALL SELECT 'bottom_ages', age::VARCHAR, NULL, patient_count FROM least_common_ages
UNION ALL SELECT 'busiest_day', visit_date::VARCHAR, NULL, patient_count FROM busiest_day
