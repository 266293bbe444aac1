-- Every raw row, deleted unless active with a stored hash found in the batch.
WITH b AS (SELECT DISTINCT sha256(concat_ws('||', coalesce("Comment", 'NULL'), coalesce("Fee_Rate", 'NULL'), coalesce("Net_Revenue", 'NULL'), coalesce("Period", 'NULL'), coalesce("Product_Line", 'NULL'), coalesce("Region", 'NULL'), coalesce("Site_Code", 'NULL'), coalesce("Units", 'NULL'))) AS h FROM incoming_perf)
SELECT "Region", "Site_Code", "Period", "Product_Line", "Units", "Net_Revenue", "Fee_Rate", "Comment", etl_id, file_id,
       NOT (coalesce(lower(CAST("IS_DELETED" AS VARCHAR)) = 'false', false) AND row_hash IN (SELECT h FROM b)
            AND row_hash IS NOT NULL) AS is_deleted,
       row_hash
FROM bronze_perf
