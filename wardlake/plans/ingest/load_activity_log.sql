-- uses: numbered_log_rows
SELECT log_id, patient_id, room_id, event_ts, content AS activity
FROM numbered_log_rows
WHERE sheet <> 'status_sheet'
