-- Last registrations that failed and whose file still waits in the landing area.
WITH last AS (SELECT file_name, max(file_id) AS file_id FROM pipeline_file GROUP BY file_name)
SELECT f.file_id, f.file_name, f.file_path, f.created_date
FROM pipeline_file f JOIN last USING (file_name, file_id)
WHERE f.file_status = 'Failed' AND f.file_path IN (SELECT path FROM workbook_files)
