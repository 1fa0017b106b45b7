-- Totals of successful and failed runs and the duration spread of successes.
WITH runs AS (SELECT DISTINCT * FROM run_history)
SELECT CAST(COUNT(*) AS BIGINT) AS total_runs,
       CAST(COUNT(*) FILTER (WHERE status = 'SUCCESS') AS BIGINT) AS successful,
       CAST(COUNT(*) FILTER (WHERE status IS DISTINCT FROM 'SUCCESS') AS BIGINT) AS failed,
       AVG(duration_sec) FILTER (WHERE status = 'SUCCESS') AS mean_duration,
       MIN(duration_sec) FILTER (WHERE status = 'SUCCESS') AS min_duration,
       MAX(duration_sec) FILTER (WHERE status = 'SUCCESS') AS max_duration
FROM runs
