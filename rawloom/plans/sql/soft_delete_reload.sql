-- Every old row flagged deleted (unknown flags stay NULL), then the batch as active.
SELECT "Region", "Site_Code", "Period", "Product_Line", "Units", "Net_Revenue", "Fee_Rate", "Comment", etl_id, file_id,
       CASE WHEN lower(CAST("IS_DELETED" AS VARCHAR)) IN ('false', 'true') THEN true END AS is_deleted, row_hash
FROM bronze_perf
UNION ALL
SELECT "Region", "Site_Code", "Period", "Product_Line", "Units", "Net_Revenue", "Fee_Rate", "Comment", etl_id, file_id,
       false, CAST(NULL AS VARCHAR)
FROM incoming_perf
