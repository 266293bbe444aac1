-- Contents active more than once, by recomputed hash.
WITH a AS (SELECT sha256(concat_ws('||', coalesce("Comment", 'NULL'), coalesce("Fee_Rate", 'NULL'), coalesce("Net_Revenue", 'NULL'), coalesce("Period", 'NULL'), coalesce("Product_Line", 'NULL'), coalesce("Region", 'NULL'), coalesce("Site_Code", 'NULL'), coalesce("Units", 'NULL'))) AS row_hash, "Site_Code", etl_id FROM bronze_perf
           WHERE lower(CAST("IS_DELETED" AS VARCHAR)) = 'false')
SELECT row_hash, min("Site_Code") AS "Site_Code", count(*) AS copies,
       coalesce(list_sort(list(DISTINCT etl_id) FILTER (WHERE etl_id IS NOT NULL)), []::BIGINT[]) AS etl_ids
FROM a GROUP BY row_hash HAVING count(*) >= 2
