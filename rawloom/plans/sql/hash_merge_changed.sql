-- Keyless change capture pairing equal rows by occurrence, oldest (etl_id, file_id) first.
WITH t AS (SELECT "Region", "Site_Code", "Period", "Product_Line", "Units", "Net_Revenue", "Fee_Rate", "Comment", etl_id, file_id,
                  CASE lower(CAST("IS_DELETED" AS VARCHAR)) WHEN 'false' THEN false WHEN 'true' THEN true END AS flag,
                  coalesce(row_hash, sha256(concat_ws('||', coalesce("Comment", 'NULL'), coalesce("Fee_Rate", 'NULL'), coalesce("Net_Revenue", 'NULL'), coalesce("Period", 'NULL'), coalesce("Product_Line", 'NULL'), coalesce("Region", 'NULL'), coalesce("Site_Code", 'NULL'), coalesce("Units", 'NULL')))) AS row_hash FROM bronze_perf),
     b AS (SELECT "Region", "Site_Code", "Period", "Product_Line", "Units", "Net_Revenue", "Fee_Rate", "Comment", etl_id, file_id, sha256(concat_ws('||', coalesce("Comment", 'NULL'), coalesce("Fee_Rate", 'NULL'), coalesce("Net_Revenue", 'NULL'), coalesce("Period", 'NULL'), coalesce("Product_Line", 'NULL'), coalesce("Region", 'NULL'), coalesce("Site_Code", 'NULL'), coalesce("Units", 'NULL'))) AS row_hash FROM incoming_perf),
     bc AS (SELECT row_hash, count(*) AS n FROM b GROUP BY 1),
     act AS (SELECT *, row_number() OVER (PARTITION BY row_hash ORDER BY etl_id NULLS FIRST, file_id NULLS FIRST, "Region" NULLS FIRST, "Site_Code" NULLS FIRST, "Period" NULLS FIRST, "Product_Line" NULLS FIRST, "Units" NULLS FIRST, "Net_Revenue" NULLS FIRST, "Fee_Rate" NULLS FIRST, "Comment" NULLS FIRST) AS rn FROM t WHERE flag = false),
     ac AS (SELECT row_hash, count(*) AS n FROM act GROUP BY 1),
     br AS (SELECT *, row_number() OVER (PARTITION BY row_hash ORDER BY etl_id NULLS FIRST, file_id NULLS FIRST, "Region" NULLS FIRST, "Site_Code" NULLS FIRST, "Period" NULLS FIRST, "Product_Line" NULLS FIRST, "Units" NULLS FIRST, "Net_Revenue" NULLS FIRST, "Fee_Rate" NULLS FIRST, "Comment" NULLS FIRST) AS rn FROM b)
SELECT "Region", "Site_Code", "Period", "Product_Line", "Units", "Net_Revenue", "Fee_Rate", "Comment", etl_id, file_id, true AS is_deleted, row_hash FROM t WHERE flag IS NULL OR flag
UNION ALL
SELECT "Region", "Site_Code", "Period", "Product_Line", "Units", "Net_Revenue", "Fee_Rate", "Comment", etl_id, file_id, act.rn > coalesce(bc.n, 0), act.row_hash
FROM act LEFT JOIN bc ON act.row_hash = bc.row_hash
UNION ALL
SELECT "Region", "Site_Code", "Period", "Product_Line", "Units", "Net_Revenue", "Fee_Rate", "Comment", etl_id, file_id, false, br.row_hash
FROM br LEFT JOIN ac ON br.row_hash = ac.row_hash WHERE br.rn > coalesce(ac.n, 0)
