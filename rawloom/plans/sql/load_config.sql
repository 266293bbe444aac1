-- Every pipeline with each of its five settings when single-valued, and the conflicting ones.
WITH sv AS (
    SELECT pipeline_id, variable_name, count(DISTINCT variable_value) AS nd, min(variable_value) AS v
    FROM pipeline_parameter
    WHERE variable_name IN ('workbook_path', 'db_catalog', 'sheet_mapping', 'archive_folder', 'failure_folder')
    GROUP BY 1, 2
), pv AS (
    SELECT pipeline_id,
           max(CASE WHEN variable_name = 'workbook_path' AND nd = 1 THEN v END) AS workbook_path,
           max(CASE WHEN variable_name = 'db_catalog' AND nd = 1 THEN v END) AS db_catalog,
           max(CASE WHEN variable_name = 'sheet_mapping' AND nd = 1 THEN v END) AS sheet_mapping,
           max(CASE WHEN variable_name = 'archive_folder' AND nd = 1 THEN v END) AS archive_folder,
           max(CASE WHEN variable_name = 'failure_folder' AND nd = 1 THEN v END) AS failure_folder,
           list_sort(list(variable_name) FILTER (WHERE nd >= 2)) AS conflicts
    FROM sv GROUP BY 1
)
SELECT p.pipeline_id, p.pipeline_name, pv.workbook_path, pv.db_catalog, pv.sheet_mapping, pv.archive_folder,
       pv.failure_folder, coalesce(pv.conflicts, []::VARCHAR[]) AS conflicts
FROM pipeline p LEFT JOIN pv USING (pipeline_id)
