-- At every arrival, count who is there.
WITH presence AS (
  SELECT event_ts::DATE AS visit_date, patient_id, min(event_ts) AS came, max(event_ts) AS went
  FROM activity_log
  WHERE patient_id IS NOT NULL AND event_ts IS NOT NULL
  GROUP BY ALL
), arrivals AS (
  SELECT DISTINCT visit_date, came AS peak_ts FROM presence
)
SELECT visit_date, count(*) AS peak_patients, peak_ts
FROM arrivals JOIN presence USING (visit_date)
WHERE peak_ts BETWEEN came AND went
GROUP BY visit_date, peak_ts
QUALIFY row_number() OVER (PARTITION BY visit_date ORDER BY count(*) DESC, peak_ts) = 1
