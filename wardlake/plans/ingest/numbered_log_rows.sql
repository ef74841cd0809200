-- The accepted log rows with the ids that they get.
-- uses: judged_log_rows
SELECT *,
       row_number() OVER (PARTITION BY sheet = 'status_sheet' ORDER BY sheet, src_row)
         + coalesce(CASE WHEN sheet = 'status_sheet' THEN (SELECT max(log_id) FROM room_log)
                         ELSE (SELECT max(log_id) FROM activity_log) END, 0) AS log_id
FROM judged_log_rows
WHERE outcome = 'loaded'
