SELECT room_id, room_name, count(DISTINCT patient_id) AS patient_count
FROM rooms LEFT JOIN activity_log USING (room_id)
GROUP BY ALL
ORDER BY patient_count, room_id
LIMIT 5
