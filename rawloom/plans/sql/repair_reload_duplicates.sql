-- Every raw row, each active content left active only in its latest load (NULL the earliest).
WITH hashed AS (SELECT *, lower("IS_DELETED") AS flag, sha256(concat_ws('||', coalesce("Comment", 'NULL'), coalesce("Fee_Rate", 'NULL'), coalesce("Net_Revenue", 'NULL'), coalesce("Period", 'NULL'), coalesce("Product_Line", 'NULL'), coalesce("Region", 'NULL'), coalesce("Site_Code", 'NULL'), coalesce("Units", 'NULL'))) AS h FROM bronze_perf),
latest AS (SELECT h, max(etl_id) AS etl_id FROM hashed WHERE flag = 'false' GROUP BY h)
SELECT "Region", "Site_Code", "Period", "Product_Line", "Units", "Net_Revenue", "Fee_Rate", "Comment", r.etl_id, file_id,
       CASE WHEN flag = 'true' THEN true WHEN flag = 'false' THEN r.etl_id IS DISTINCT FROM l.etl_id END AS is_deleted, row_hash
FROM hashed r LEFT JOIN latest l ON r.h = l.h AND r.flag = 'false'
