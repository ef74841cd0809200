-- uses: patients_by_age_band_docs, patients_by_gender_docs, busiest_day_docs
-- uses: most_common_ages_docs, least_common_ages_docs
-- uses: patients_per_room_docs, most_used_rooms_docs, least_used_rooms_docs
SELECT 'rooms' AS report, room_id::VARCHAR AS item, room_name, patient_count
FROM patients_per_room_docs
UNION ALL SELECT 'top_rooms', room_id::VARCHAR, room_name, patient_count FROM most_used_rooms_docs
UNION ALL
SELECT 'bottom_rooms', room_id::VARCHAR, room_name, patient_count FROM least_used_rooms_docs
UNION ALL SELECT 'age_bands', age_band, NULL, patient_count FROM patients_by_age_band_docs
UNION ALL SELECT 'genders', gender, NULL, patient_count FROM patients_by_gender_docs
UNION ALL SELECT 'top_ages', age::VARCHAR, NULL, patient_count FROM most_common_ages_docs
UNION ALL SELECT 'bottom_ages', age::VARCHAR, NULL, patient_count FROM least_common_ages_docs
UNION ALL SELECT 'busiest_day', visit_date::VARCHAR, NULL, patient_count FROM busiest_day_docs
