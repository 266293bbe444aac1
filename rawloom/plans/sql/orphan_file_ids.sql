-- File ids on raw, batch and external rows that the ledger does not know.
WITH r AS (
    SELECT 'bronze_perf' AS table_name, file_id FROM bronze_perf
    UNION ALL SELECT 'incoming_perf', file_id FROM incoming_perf
    UNION ALL SELECT 'external_perf', file_id FROM external_perf
)
SELECT table_name, file_id, count(*) AS rows FROM r
WHERE file_id IS NOT NULL AND file_id NOT IN (SELECT file_id FROM pipeline_file)
GROUP BY 1, 2
