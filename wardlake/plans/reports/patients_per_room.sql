SELECT room_id, room_name, count(DISTINCT patient_id) AS patient_count
FROM rooms JOIN activity_log USING (room_id)
GROUP BY ALL
