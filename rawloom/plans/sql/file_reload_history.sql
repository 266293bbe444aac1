-- Registrations, time span, last status, failures and folders of every file name.
SELECT file_name, count(*) AS registrations, min(created_date) AS first_created, max(created_date) AS last_created,
       arg_max(file_status, file_id) AS last_status, count(*) FILTER (WHERE file_status = 'Failed') AS failed,
       count(DISTINCT regexp_replace(file_path, '[^/]*$', '')) AS folders
FROM pipeline_file GROUP BY file_name
