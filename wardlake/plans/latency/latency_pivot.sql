-- uses: latency_summary
SELECT query_name,
       r.avg_seconds AS relational_avg, r.med_seconds AS relational_med,
       r.p90_seconds AS relational_p90,
       d.avg_seconds AS document_avg, d.med_seconds AS document_med, d.p90_seconds AS document_p90
FROM (FROM latency_summary WHERE backend = 'relational') r
FULL JOIN (FROM latency_summary WHERE backend = 'document') d USING (query_name)
