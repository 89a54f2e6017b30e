-- The runs that differ before and after the change feed.
WITH compared AS (
    SELECT run_id, o.fields AS old_fields, n.fields AS new_fields
    FROM (SELECT run_id, to_json(r) AS fields FROM job_runs r) o
        FULL JOIN (SELECT run_id, to_json(r) AS fields FROM entity_store_merge r) n USING (run_id)
)
SELECT run_id,
    CASE WHEN old_fields IS NULL THEN 'added' WHEN new_fields IS NULL THEN 'deleted'
        ELSE 'changed' END AS change_kind,
    if(change_kind = 'changed', list_sort(list_filter(json_keys(old_fields), lambda name:
        json_extract_string(old_fields, name) IS DISTINCT FROM json_extract_string(new_fields, name)
    )), []) AS changed_columns
FROM compared
WHERE old_fields::VARCHAR IS DISTINCT FROM new_fields::VARCHAR
