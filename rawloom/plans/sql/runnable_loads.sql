-- Pipelines whose single db_catalog value does not contain the legacy marker.
WITH sv AS (
    SELECT pipeline_id, count(DISTINCT variable_value) AS nd, min(variable_value) AS v
    FROM pipeline_parameter WHERE variable_name = 'db_catalog' GROUP BY 1
)
SELECT p.pipeline_id, p.pipeline_name, CASE WHEN sv.nd = 1 THEN sv.v END AS db_catalog
FROM pipeline p LEFT JOIN sv USING (pipeline_id)
WHERE NOT coalesce(contains(CASE WHEN sv.nd = 1 THEN sv.v END, '_legacy'), false)
