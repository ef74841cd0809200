SELECT log_id, patient_id, room_id, event_ts, activity FROM activity_log
