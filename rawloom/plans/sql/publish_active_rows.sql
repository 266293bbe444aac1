-- What publishing the raw table writes: active rows, load id reset to -1 as the last column.
SELECT "Region", "Site_Code", "Period", "Product_Line", "Units", "Net_Revenue", "Fee_Rate", "Comment", file_id,
       "IS_DELETED", row_hash, CAST(-1 AS BIGINT) AS etl_id
FROM bronze_perf WHERE lower(CAST("IS_DELETED" AS VARCHAR)) = 'false'
