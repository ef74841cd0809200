WITH samples AS (
  SELECT query_name, backend, CASE WHEN isfinite(seconds) THEN seconds END AS taken FROM timings
)
SELECT query_name, backend, count(taken) AS sample_count, count(*) - count(taken) AS failed_count,
       round_even(avg(taken), 5) AS avg_seconds,
       round_even(quantile_cont(taken, 0.5), 5) AS med_seconds,
       round_even(quantile_cont(taken, 0.9), 5) AS p90_seconds
FROM samples
GROUP BY query_name, backend
HAVING count(taken) > 0
