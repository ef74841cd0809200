-- The complete activities, each with the patient's previous room if that was at most 4 hours ago.
SELECT *, (epoch_us(event_ts) - epoch_us(lag(event_ts) OVER route)) / 1e6 AS gap_seconds,
       CASE WHEN gap_seconds <= 4 * 3600 THEN lag(room_id) OVER route END AS from_room_id
FROM activity_log
WHERE patient_id IS NOT NULL AND room_id IS NOT NULL AND event_ts IS NOT NULL
WINDOW route AS (PARTITION BY patient_id ORDER BY event_ts, log_id)
