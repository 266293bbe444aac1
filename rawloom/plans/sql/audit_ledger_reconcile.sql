-- Audit rows without a successful file and successful files without audit rows.
WITH a AS (SELECT file_name, count(*) AS audit_rows FROM (SELECT DISTINCT * FROM file_store_metadata) GROUP BY 1),
     s AS (SELECT file_name, count(*) AS success_rows FROM pipeline_file WHERE file_status = 'Success' GROUP BY 1),
     j AS (SELECT coalesce(a.file_name, s.file_name) AS file_name, coalesce(audit_rows, 0) AS audit_rows,
                  coalesce(success_rows, 0) AS success_rows
           FROM a FULL OUTER JOIN s ON a.file_name = s.file_name)
SELECT file_name, audit_rows, success_rows,
       CASE WHEN audit_rows > 0 AND success_rows > 0 THEN 'ok'
            WHEN audit_rows > 0 THEN 'audit_without_success' ELSE 'success_without_audit' END AS status
FROM j
