-- Per table and load: rows by state, and the ledger files and audited sheets behind them.
WITH links AS (
  SELECT DISTINCT r.table_name, r.etl_id, f.file_name, f.file_status, year(f.created_date) AS y, month(f.created_date) AS m
  FROM raw_table_rows r JOIN pipeline_file f ON r.file_id = f.file_id),
sheets AS (
  SELECT DISTINCT l.table_name, l.etl_id, a.*
  FROM links l JOIN (SELECT DISTINCT * FROM file_store_metadata) a
    ON a.destination_table = l.table_name AND a.file_name = l.file_name AND a.load_year = l.y AND a.load_month = l.m)
SELECT table_name, etl_id, count(*) AS rows_loaded, count(*) FILTER (WHERE lower("IS_DELETED") = 'false') AS active_rows,
       count(*) FILTER (WHERE lower("IS_DELETED") = 'true') AS expired_rows,
       coalesce((SELECT list_sort(list(DISTINCT file_name)) FROM links l WHERE l.table_name = r.table_name AND l.etl_id IS NOT DISTINCT FROM r.etl_id), []) AS files,
       coalesce((SELECT list_sort(list(DISTINCT file_status)) FROM links l WHERE l.table_name = r.table_name AND l.etl_id IS NOT DISTINCT FROM r.etl_id), []) AS file_statuses,
       (SELECT count(*) FROM sheets s WHERE s.table_name = r.table_name AND s.etl_id IS NOT DISTINCT FROM r.etl_id) AS audit_sheets
FROM raw_table_rows r GROUP BY table_name, etl_id
