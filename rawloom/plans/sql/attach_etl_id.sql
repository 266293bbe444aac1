-- Each run id with its load id when exactly one is recorded.
SELECT job_run_id,
       CASE WHEN count(DISTINCT etl_id) = 1 THEN min(etl_id) END AS etl_id,
       count(DISTINCT etl_id) AS etl_ids,
       CASE WHEN count(DISTINCT etl_id) = 1 THEN 'ok' WHEN count(DISTINCT etl_id) > 1 THEN 'conflict' END AS status
FROM pipeline_history GROUP BY job_run_id
