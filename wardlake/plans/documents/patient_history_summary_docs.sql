-- uses: unwind_patient_docs
SELECT patient_id, count(entry_no) AS activity_count,
       coalesce(list_sort(list(DISTINCT room_id) FILTER (room_id IS NOT NULL)), []) AS room_ids,
       count(DISTINCT room_id) AS room_count, min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM patient_docs LEFT JOIN unwind_patient_docs USING (patient_id)
GROUP BY patient_id
