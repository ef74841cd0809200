-- uses: latency_pivot
SELECT query_name,
       ['relational', 'tie', 'document'][2 + sign(relational_avg - document_avg)] AS faster_by_avg,
       CASE WHEN relational_avg = document_avg THEN 0
            ELSE 100 * abs(relational_avg - document_avg)
                 / nullif(greatest(relational_avg, document_avg), 0) END AS percent_faster,
       ['relational', 'tie', 'document'][2 + sign(relational_med - document_med)] AS faster_by_med
FROM latency_pivot
WHERE relational_avg IS NOT NULL AND document_avg IS NOT NULL
