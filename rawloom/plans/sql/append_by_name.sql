-- The raw table with every incoming row appended, bound by name.
SELECT * FROM bronze_perf
UNION ALL
SELECT "Region", "Site_Code", "Period", "Product_Line", "Units", "Net_Revenue", "Fee_Rate", "Comment", etl_id, file_id,
       CAST(NULL AS VARCHAR) AS "IS_DELETED", CAST(NULL AS VARCHAR) AS row_hash
FROM incoming_perf
