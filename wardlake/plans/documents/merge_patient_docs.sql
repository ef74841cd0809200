-- uses: coerce_types, delivered_histories
WITH lasts AS (
  SELECT patient_id, age, gender FROM coerce_types
  WHERE patient_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY src_row DESC) = 1
), people AS (
  FROM lasts
  UNION ALL
  SELECT patient_id, age, gender FROM patient_docs ANTI JOIN lasts USING (patient_id)
)
SELECT people.*, coalesce(d.activities, []) || coalesce(h.activities, []) AS activities
FROM people
LEFT JOIN patient_docs d USING (patient_id)
LEFT JOIN delivered_histories h USING (patient_id)
