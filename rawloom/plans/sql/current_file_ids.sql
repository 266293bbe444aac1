-- The newest registration of every file name.
SELECT file_name, max(file_id) AS file_id, arg_max(file_status, file_id) AS file_status,
       arg_max(created_date, file_id) AS created_date, count(*) AS registrations
FROM pipeline_file GROUP BY file_name
