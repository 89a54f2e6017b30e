-- The audit trail, searched by user, by operation and by table.
WITH trail AS (
    SELECT DISTINCT change_id, 'job_runs' AS table_name, run_id, op AS operation,
        coalesce(changed_by, 'data not available') AS user_name,
        date_trunc('second', changed_at) AS audited_at
    FROM job_run_changes
)
SELECT 'by_user' AS search_name, * FROM trail WHERE user_name = 'svc_loader'
UNION ALL
SELECT 'by_operation', * FROM trail WHERE operation = 'DELETE'
UNION ALL
SELECT 'by_table', * FROM trail WHERE table_name = 'job_runs'
