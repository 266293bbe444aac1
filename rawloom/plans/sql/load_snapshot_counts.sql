-- Rows per load id and flag state.
SELECT etl_id,
       CASE lower(CAST("IS_DELETED" AS VARCHAR)) WHEN 'false' THEN false WHEN 'true' THEN true END AS is_deleted,
       count(*) AS rows
FROM bronze_perf GROUP BY 1, 2
