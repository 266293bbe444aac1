-- Distinct sheets, files and pipelines loaded per destination and month.
SELECT destination_table, load_year, load_month, count(*) AS sheets, count(DISTINCT file_name) AS files,
       count(DISTINCT pipeline_name) AS loads
FROM (SELECT DISTINCT * FROM file_store_metadata)
GROUP BY 1, 2, 3
