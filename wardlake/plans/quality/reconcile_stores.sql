-- uses: unwind_patient_docs
WITH logged AS (
  SELECT patient_id, date_trunc('second', event_ts), room_id, activity FROM activity_log
), embedded AS (
  SELECT patient_id, date_trunc('second', event_ts), room_id, activity FROM unwind_patient_docs
), common AS (
  FROM logged INTERSECT ALL FROM embedded
), people AS (
  SELECT coalesce(p.patient_id, d.patient_id) AS id,
         CASE WHEN d.patient_id IS NULL THEN 'relational'
              WHEN p.patient_id IS NULL THEN 'document'
              ELSE 'both' END AS found_in,
         p.age IS NOT DISTINCT FROM d.age AND p.gender IS NOT DISTINCT FROM d.gender AS alike
  FROM patients p FULL JOIN patient_docs d ON p.patient_id = d.patient_id
), compared AS (
  SELECT id AS patient_id, found_in, CASE WHEN found_in = 'both' THEN alike END AS same_person,
         (SELECT count(*) FROM logged WHERE logged.patient_id = id) AS log_rows,
         (SELECT count(*) FROM embedded WHERE embedded.patient_id = id) AS doc_entries,
         (SELECT count(*) FROM common WHERE common.patient_id = id) AS matched
  FROM people
)
SELECT *, same_person IS TRUE AND log_rows = doc_entries AND log_rows = matched AS in_sync
FROM compared
