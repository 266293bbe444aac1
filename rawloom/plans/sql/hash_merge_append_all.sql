-- Rows whose hash left the batch expire, then the whole batch is appended as active.
WITH t AS (SELECT "Region", "Site_Code", "Period", "Product_Line", "Units", "Net_Revenue", "Fee_Rate", "Comment", etl_id, file_id, "IS_DELETED", coalesce(row_hash, sha256(concat_ws('||', coalesce("Comment", 'NULL'), coalesce("Fee_Rate", 'NULL'), coalesce("Net_Revenue", 'NULL'), coalesce("Period", 'NULL'), coalesce("Product_Line", 'NULL'), coalesce("Region", 'NULL'), coalesce("Site_Code", 'NULL'), coalesce("Units", 'NULL')))) AS row_hash FROM bronze_perf),
     b AS (SELECT "Region", "Site_Code", "Period", "Product_Line", "Units", "Net_Revenue", "Fee_Rate", "Comment", etl_id, file_id, sha256(concat_ws('||', coalesce("Comment", 'NULL'), coalesce("Fee_Rate", 'NULL'), coalesce("Net_Revenue", 'NULL'), coalesce("Period", 'NULL'), coalesce("Product_Line", 'NULL'), coalesce("Region", 'NULL'), coalesce("Site_Code", 'NULL'), coalesce("Units", 'NULL'))) AS row_hash FROM incoming_perf)
SELECT "Region", "Site_Code", "Period", "Product_Line", "Units", "Net_Revenue", "Fee_Rate", "Comment", etl_id, file_id,
       NOT (coalesce(lower(CAST("IS_DELETED" AS VARCHAR)) = 'false', false)
            AND row_hash IN (SELECT row_hash FROM b)) AS is_deleted, row_hash
FROM t
UNION ALL
SELECT "Region", "Site_Code", "Period", "Product_Line", "Units", "Net_Revenue", "Fee_Rate", "Comment", etl_id, file_id, false, row_hash FROM b
