-- Each patient's delivered activities as a list, with the room names of the same delivery.
-- uses: delivered_log_rows
WITH last_names AS (
  SELECT idhabitacion, habitacion FROM room_sheet
  QUALIFY row_number() OVER (PARTITION BY idhabitacion ORDER BY src_row DESC) = 1
), named AS (
  SELECT *, CASE WHEN idhabitacion IS NULL THEN 'Desconocida' ELSE habitacion END AS room_name
  FROM delivered_log_rows LEFT JOIN last_names ON room_id = idhabitacion
  WHERE sheet <> 'status_sheet' AND time_outcome <> 'unparsed'
)
SELECT patient_id,
       list(struct_pack(event_ts, activity := content, room := struct_pack(room_id, room_name))
            ORDER BY sheet, src_row) AS activities
FROM named
GROUP BY patient_id
