WITH holding AS (
  SELECT * FROM room_log
  WHERE room_id IS NOT NULL AND event_ts IS NOT NULL
  QUALIFY log_id = max(log_id) OVER (PARTITION BY room_id, event_ts)
)
SELECT a.log_id, a.room_id, a.event_ts, s.log_id AS status_log_id, s.event_ts AS status_ts, s.status
FROM activity_log a ASOF LEFT JOIN holding s ON a.room_id = s.room_id AND a.event_ts >= s.event_ts
