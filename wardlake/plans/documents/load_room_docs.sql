-- uses: delivered_log_rows
WITH firsts AS (
  SELECT idhabitacion AS room_id, habitacion AS room_name FROM room_sheet
  WHERE idhabitacion IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY idhabitacion ORDER BY src_row) = 1
), entries AS (
  SELECT *, row_number() OVER (PARTITION BY room_id ORDER BY src_row) AS entry_no
  FROM delivered_log_rows
  WHERE sheet = 'status_sheet' AND time_outcome <> 'unparsed'
)
SELECT room_id, room_name, coalesce(entry_no, 0) AS entry_no, event_ts, content AS status
FROM firsts LEFT JOIN entries USING (room_id)
