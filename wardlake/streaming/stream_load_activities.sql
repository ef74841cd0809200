-- uses: judged_log_rows
SELECT right(sheet, 1)::INTEGER AS src_idx, src_row, patient_id, room_id, event_ts,
       content AS activity, outcome
FROM judged_log_rows
WHERE sheet <> 'status_sheet'
