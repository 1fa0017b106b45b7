-- The 20 most recent distinct runs, newest first, ties by run id.
WITH runs AS (SELECT DISTINCT * FROM run_history),
ranked AS (
  SELECT run_id, start_time, status, duration_sec, dq_status,
         ROW_NUMBER() OVER (ORDER BY TRY_STRPTIME(REPLACE(start_time, ' UTC', ''), '%Y-%m-%d %H:%M:%S')
                            DESC NULLS LAST, run_id) AS rank
  FROM runs
)
SELECT CAST(rank AS INTEGER) AS rank, run_id, start_time, status, duration_sec, dq_status
FROM ranked WHERE rank <= 20 ORDER BY rank
