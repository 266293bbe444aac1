-- Rows of the raw table whose flag reads 'false' in any letter case.
SELECT * FROM bronze_perf WHERE lower(CAST("IS_DELETED" AS VARCHAR)) = 'false'
