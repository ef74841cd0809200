-- uses: coerce_types, delivered_histories
WITH firsts AS (
  SELECT * FROM coerce_types
  WHERE patient_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY src_row) = 1
)
SELECT patient_id, age, gender, coalesce(activities, []) AS activities
FROM firsts LEFT JOIN delivered_histories USING (patient_id)
