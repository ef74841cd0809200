WITH counts AS (
  SELECT date_trunc('month', event_ts)::DATE AS month_start, room_id, room_name,
         count(DISTINCT patient_id) AS patient_count
  FROM activity_log JOIN rooms USING (room_id)
  WHERE patient_id IS NOT NULL AND event_ts IS NOT NULL
  GROUP BY ALL
)
SELECT month_start,
       (row_number() OVER (PARTITION BY month_start ORDER BY patient_count DESC, room_id))::INTEGER
         AS room_rank,
       room_id, room_name, patient_count
FROM counts
QUALIFY room_rank <= 5
