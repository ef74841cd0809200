-- uses: delivered_log_rows
SELECT sheet, src_row, event_ts, time_outcome AS outcome FROM delivered_log_rows
