-- uses: coerce_types
WITH winners AS (
  SELECT patient_id, age, gender FROM coerce_types
  WHERE patient_id IS NOT NULL AND coalesce(length(gender), 0) <= 20
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY src_row DESC) = 1
)
SELECT winners.*,
       CASE WHEN patients.patient_id IS NULL THEN 'inserted'
            WHEN winners.age IS DISTINCT FROM patients.age
              OR winners.gender IS DISTINCT FROM patients.gender THEN 'updated'
            ELSE 'unchanged' END AS action
FROM winners LEFT JOIN patients ON winners.patient_id = patients.patient_id
UNION ALL
SELECT patient_id, age, gender, 'unchanged' FROM patients ANTI JOIN winners USING (patient_id)
