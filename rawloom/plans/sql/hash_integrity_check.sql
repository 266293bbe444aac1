-- Per load id: rows, rows without a stored hash, rows whose stored hash disagrees.
SELECT etl_id, count(*) AS rows, count(*) FILTER (WHERE row_hash IS NULL) AS null_hashes,
       count(*) FILTER (WHERE row_hash IS NOT NULL AND row_hash <> sha256(concat_ws('||', coalesce("Comment", 'NULL'), coalesce("Fee_Rate", 'NULL'), coalesce("Net_Revenue", 'NULL'), coalesce("Period", 'NULL'), coalesce("Product_Line", 'NULL'), coalesce("Region", 'NULL'), coalesce("Site_Code", 'NULL'), coalesce("Units", 'NULL')))) AS mismatched
FROM bronze_perf GROUP BY etl_id
