WITH periods AS (
  SELECT room_id, status, event_ts AS began,
         lead(event_ts) OVER (PARTITION BY room_id ORDER BY event_ts, log_id) AS ended
  FROM room_log
  WHERE room_id IS NOT NULL AND event_ts IS NOT NULL
), pieces AS (
  SELECT *, unnest(generate_series(began::DATE, ended::DATE, INTERVAL 1 DAY)) AS midnight
  FROM periods
), totals AS (
  SELECT room_id, midnight::DATE AS status_date, status,
         sum(epoch_us(least(ended, midnight + INTERVAL 1 DAY))
             - epoch_us(greatest(began, midnight))) / 1e6 AS seconds
  FROM pieces
  GROUP BY ALL
)
SELECT * FROM totals WHERE seconds > 0
