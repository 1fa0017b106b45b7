-- Runs rebuilt from log lines: first start line and first end line per run id.
WITH l AS (
  SELECT line_id, file_name, line, regexp_extract(line, 'Run ID: ([A-Z0-9]*)', 1) AS run_id FROM run_log
),
starts AS (
  SELECT run_id, arg_min(line, line_id) AS line, arg_min(file_name, line_id) AS file_name
  FROM l WHERE line LIKE '%PIPELINE START%' AND run_id <> '' GROUP BY run_id
),
ends AS (
  SELECT run_id, arg_min(line, line_id) AS line
  FROM l WHERE line LIKE '%Status:%' AND line LIKE '%Duration:%' AND run_id <> '' GROUP BY run_id
)
SELECT s.run_id,
       TRY_CAST(CASE WHEN starts_with(s.line, '[') THEN substr(s.line, 2, 19) END AS TIMESTAMP) AS start_time,
       CASE WHEN e.line IS NULL THEN NULL WHEN e.line LIKE '%SUCCESS%' THEN 'SUCCESS' ELSE 'FAILED' END AS status,
       TRY_CAST(NULLIF(regexp_extract(e.line, 'Duration: ([0-9]+(\.[0-9]+)?)s', 1), '') AS DOUBLE) AS duration_sec,
       s.file_name
FROM starts s LEFT JOIN ends e USING (run_id)
