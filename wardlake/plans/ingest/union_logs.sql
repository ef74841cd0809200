WITH stacked AS (
  SELECT 1 AS src_idx, src_row, idpaciente AS patient_id, idhabitacion AS room_id,
         timestamp_text AS time_text, actividad AS activity, NULL::VARCHAR AS remark
  FROM activity_sheet_1
  UNION ALL
  SELECT 2, src_row, idpaciente, idhabitacion, fechahora, actividad, nota FROM activity_sheet_2
)
SELECT row_number() OVER (ORDER BY src_idx, src_row) - 1 AS row_no, * FROM stacked
