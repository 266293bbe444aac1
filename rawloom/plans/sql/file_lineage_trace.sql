-- Every (load, file) of the raw table with its rows, active rows and ledger file.
WITH g AS (
    SELECT etl_id, file_id, count(*) AS rows,
           count(*) FILTER (WHERE lower(CAST("IS_DELETED" AS VARCHAR)) = 'false') AS active_rows
    FROM bronze_perf GROUP BY 1, 2
)
SELECT g.etl_id, g.file_id, g.rows, g.active_rows, f.file_name, f.file_path, f.file_status, f.created_date
FROM g LEFT JOIN pipeline_file f ON g.file_id = f.file_id
