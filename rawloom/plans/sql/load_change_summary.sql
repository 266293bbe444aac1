-- Rows added, removed and unchanged by content between consecutive loads.
WITH c AS (SELECT etl_id, sha256(concat_ws('||', coalesce("Comment", 'NULL'), coalesce("Fee_Rate", 'NULL'), coalesce("Net_Revenue", 'NULL'), coalesce("Period", 'NULL'), coalesce("Product_Line", 'NULL'), coalesce("Region", 'NULL'), coalesce("Site_Code", 'NULL'), coalesce("Units", 'NULL'))) AS h, count(*) AS n FROM bronze_perf
           WHERE etl_id IS NOT NULL AND etl_id <> -1 GROUP BY 1, 2),
     t AS (SELECT etl_id, sum(n) AS total FROM c GROUP BY 1),
     s AS (SELECT etl_id, total, lag(etl_id) OVER (ORDER BY etl_id) AS previous_etl_id,
                  lag(total) OVER (ORDER BY etl_id) AS previous_total FROM t),
     u AS (SELECT s.etl_id, sum(least(c1.n, c2.n)) AS unchanged
           FROM s JOIN c c1 ON c1.etl_id = s.etl_id JOIN c c2 ON c2.etl_id = s.previous_etl_id AND c2.h = c1.h
           GROUP BY 1)
SELECT s.etl_id, s.previous_etl_id, CAST(s.total - coalesce(u.unchanged, 0) AS BIGINT) AS added,
       CAST(s.previous_total - coalesce(u.unchanged, 0) AS BIGINT) AS removed,
       CAST(coalesce(u.unchanged, 0) AS BIGINT) AS unchanged
FROM s LEFT JOIN u USING (etl_id) WHERE s.previous_etl_id IS NOT NULL
