SELECT room_id, date_trunc('month', event_ts)::DATE AS month_start, room_name,
       coalesce(list(struct_pack(event_ts, status) ORDER BY log_id) FILTER (log_id IS NOT NULL), [])
         AS statuses
FROM rooms LEFT JOIN room_log USING (room_id)
GROUP BY room_id, month_start, room_name
