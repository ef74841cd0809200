WITH dated AS (
  SELECT patient_id, event_ts::DATE AS visit_date,
         (min(event_ts) OVER (PARTITION BY patient_id))::DATE AS first_date
  FROM activity_log
  WHERE event_ts IS NOT NULL
)
SELECT visit_date, count(*) AS activity_count, count(DISTINCT patient_id) AS patient_count,
       count(DISTINCT patient_id) FILTER (visit_date = first_date) AS new_patient_count
FROM dated
GROUP BY visit_date
