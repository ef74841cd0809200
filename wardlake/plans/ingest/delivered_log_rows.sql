-- The rows of the three log sheets, with their times taken apart field by field.
WITH stacked AS (
  SELECT 'activity_sheet_1' AS sheet, src_row, idpaciente AS patient_id, idhabitacion AS room_id,
         timestamp_text AS time_text, actividad AS content
  FROM activity_sheet_1
  UNION ALL
  SELECT 'activity_sheet_2', src_row, idpaciente, idhabitacion, fechahora, actividad
  FROM activity_sheet_2
  UNION ALL
  SELECT 'status_sheet', src_row, NULL, idhabitacion, timestamp_text, status FROM status_sheet
), fields AS (
  SELECT *, trim(time_text, ' ') AS trimmed,
         unnest(regexp_extract(
           trim(time_text, ' '),
           '^(?:(\d{4})-(\d\d)-(\d\d)|(\d\d?)/(\d\d?)/(\d{4}))'
             || '(?:([ T])(\d\d?):(\d\d)(?::(\d\d)(?:\.(\d{1,6}))?)?(?: ([AaPp])[Mm])?)?$',
           ['iso_y', 'iso_m', 'iso_d', 'a', 'b', 'y', 'sep', 'h', 'mi', 's', 'frac', 'half']))
  FROM stacked
), numbers AS (
  SELECT *,
         try_cast(concat(iso_y, y) AS INTEGER) AS yr,
         CASE WHEN iso_y <> '' THEN try(make_date(yr, iso_m::INTEGER, iso_d::INTEGER))
              WHEN try_cast(a AS INTEGER) > 12 THEN try(make_date(yr, b::INTEGER, a::INTEGER))
              WHEN y <> '' THEN try(make_date(yr, a::INTEGER, b::INTEGER)) END AS written_date,
         coalesce(try_cast(h AS BIGINT), 0) AS hh,
         coalesce(try_cast(mi AS BIGINT), 0) AS mm,
         coalesce(try_cast(s AS BIGINT), 0) AS ss,
         CASE upper(half) WHEN 'A' THEN hh % 12 WHEN 'P' THEN hh % 12 + 12 ELSE hh END AS hh24
  FROM fields
), timed AS (
  SELECT *,
         CASE WHEN regexp_full_match(trimmed, '\d{5}(\.\d+)?')
                THEN TIMESTAMP '1899-12-30'
                     + to_seconds(round(try_cast(trimmed AS DECIMAL(30, 22)) * 86400)::BIGINT)
              WHEN yr = 0 OR (y <> '' AND sep = 'T') OR hh > 23 OR mm > 59 OR ss > 59 THEN NULL
              WHEN half <> '' AND hh NOT BETWEEN 1 AND 12 THEN NULL
              ELSE written_date + to_seconds(hh24 * 3600 + mm * 60 + ss)
                   + to_microseconds(rpad(coalesce(frac, ''), 6, '0')::BIGINT) END AS event_ts
  FROM numbers
)
SELECT sheet, src_row, patient_id, room_id, event_ts, content,
       CASE WHEN event_ts IS NOT NULL THEN 'parsed'
            WHEN coalesce(trimmed, '') = '' THEN 'blank'
            ELSE 'unparsed' END AS time_outcome
FROM timed
