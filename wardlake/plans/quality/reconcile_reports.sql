-- uses: publish_reports, publish_reports_docs
SELECT coalesce(r.report, d.report) AS report, coalesce(r.item, d.item) AS item,
       r.patient_count AS relational_count, d.patient_count AS document_count,
       r.patient_count IS NOT DISTINCT FROM d.patient_count AS agrees
FROM publish_reports r
FULL JOIN publish_reports_docs d ON r.report = d.report AND r.item IS NOT DISTINCT FROM d.item
