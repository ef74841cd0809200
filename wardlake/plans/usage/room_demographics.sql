-- uses: banded_patients
SELECT CASE grouping(room_id, age_band, gender)
         WHEN 0 THEN 'gender' WHEN 1 THEN 'band' WHEN 3 THEN 'room' ELSE 'all' END AS grain,
       room_id, age_band, gender,
       count(DISTINCT patient_id) AS patient_count, count(*) AS activity_count
FROM activity_log JOIN banded_patients USING (patient_id) JOIN rooms USING (room_id)
GROUP BY ROLLUP (room_id, age_band, gender)
HAVING count(*) > 0
