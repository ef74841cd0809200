WITH marked AS (
  SELECT *, event_ts <= lag(event_ts) OVER route + INTERVAL 4 HOUR AS continues
  FROM activity_log
  WHERE patient_id IS NOT NULL AND event_ts IS NOT NULL
  WINDOW route AS (PARTITION BY patient_id ORDER BY event_ts, log_id)
), numbered AS (
  SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER route AS visit_no
  FROM marked
  WINDOW route AS (PARTITION BY patient_id ORDER BY event_ts, log_id)
)
SELECT patient_id, visit_no::INTEGER AS visit_no, min(event_ts) AS start_ts,
       max(event_ts) AS end_ts, count(*) AS activity_count, count(DISTINCT room_id) AS room_count
FROM numbered
GROUP BY ALL
