-- Every raw row with a missing content hash filled in.
SELECT "Region", "Site_Code", "Period", "Product_Line", "Units", "Net_Revenue", "Fee_Rate", "Comment", etl_id, file_id, "IS_DELETED", coalesce(row_hash, sha256(concat_ws('||', coalesce("Comment", 'NULL'), coalesce("Fee_Rate", 'NULL'), coalesce("Net_Revenue", 'NULL'), coalesce("Period", 'NULL'), coalesce("Product_Line", 'NULL'), coalesce("Region", 'NULL'), coalesce("Site_Code", 'NULL'), coalesce("Units", 'NULL')))) AS row_hash
FROM bronze_perf
