SELECT room_id, room_name, count(log_id) OVER (PARTITION BY room_id ORDER BY log_id) AS entry_no,
       event_ts, status
FROM rooms LEFT JOIN room_log USING (room_id)
