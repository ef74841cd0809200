-- uses: daily_patient_counts
SELECT visit_date, patient_count, activity_count,
       row_number() OVER (ORDER BY patient_count DESC, visit_date) = 1 AS is_busiest
FROM daily_patient_counts
