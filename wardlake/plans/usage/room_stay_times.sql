-- uses: route_steps
WITH numbered AS (
  SELECT *, count(*) FILTER (from_room_id IS DISTINCT FROM room_id)
              OVER (PARTITION BY patient_id ORDER BY event_ts, log_id) AS stay_no
  FROM route_steps
), stays AS (
  SELECT room_id, (epoch_us(max(event_ts)) - epoch_us(min(event_ts))) / 1e6 AS taken
  FROM numbered
  GROUP BY patient_id, stay_no, room_id
)
SELECT room_id, count(*) AS stay_count, avg(taken) AS avg_seconds,
       quantile_cont(taken, 0.5) AS med_seconds, quantile_cont(taken, 0.9) AS p90_seconds
FROM stays
GROUP BY room_id
