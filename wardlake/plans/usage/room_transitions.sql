-- uses: route_steps
SELECT from_room_id, room_id AS to_room_id, count(*) AS move_count,
       count(DISTINCT patient_id) AS patient_count, avg(gap_seconds) AS avg_gap_seconds
FROM route_steps
WHERE from_room_id <> room_id
GROUP BY ALL
