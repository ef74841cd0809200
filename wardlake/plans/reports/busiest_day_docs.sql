-- uses: unwind_patient_docs
SELECT event_ts::DATE::VARCHAR AS visit_date, count(DISTINCT patient_id) AS patient_count
FROM unwind_patient_docs
GROUP BY ALL
ORDER BY patient_count DESC, visit_date NULLS FIRST
LIMIT 1
