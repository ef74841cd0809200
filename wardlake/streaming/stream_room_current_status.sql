WITH latest AS (
  SELECT *, count(*) OVER (PARTITION BY room_id) AS updates
  FROM room_log
  WHERE event_ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY room_id ORDER BY event_ts DESC, log_id DESC) = 1
)
SELECT room_id, room_name, status, event_ts AS status_ts, coalesce(updates, 0) AS update_count
FROM rooms LEFT JOIN latest USING (room_id)
