-- The stored activities with the names of their rooms.
SELECT log_id, patient_id, a.room_id,
       CASE WHEN r.room_id IS NULL THEN 'Desconocida' ELSE r.room_name END AS room_name,
       event_ts, activity
FROM activity_log a LEFT JOIN rooms r ON a.room_id = r.room_id
