-- Base names shared by several landing paths.
WITH p AS (SELECT DISTINCT path FROM workbook_files)
SELECT regexp_extract(path, '[^/]*$') AS file_name, list_sort(list(path)) AS paths,
       count(DISTINCT regexp_replace(path, '[^/]*$', '')) AS folders
FROM p GROUP BY 1 HAVING count(*) >= 2
