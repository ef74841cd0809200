-- The delivered log rows, each with 'loaded' or the first reason to refuse it.
-- uses: delivered_log_rows
WITH known_patients AS (
  SELECT patient_id FROM patients
  UNION
  SELECT idpaciente FROM patient_sheet
  WHERE idpaciente IS NOT NULL AND coalesce(length(genero), 0) <= 20
), known_rooms AS (
  SELECT room_id FROM rooms
  UNION
  SELECT idhabitacion FROM room_sheet
  WHERE idhabitacion IS NOT NULL AND coalesce(length(habitacion), 0) <= 100
)
SELECT *,
       CASE WHEN time_outcome = 'unparsed' THEN 'bad_time'
            WHEN patient_id IS NOT NULL AND patient_id NOT IN (FROM known_patients)
              THEN 'unknown_patient'
            WHEN room_id IS NOT NULL AND room_id NOT IN (FROM known_rooms) THEN 'unknown_room'
            ELSE 'loaded' END AS outcome
FROM delivered_log_rows
