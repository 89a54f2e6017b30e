-- HBase alerts with their attributes as a message and as JSON.
WITH attributed AS (
    SELECT policy_id, line_id, site, ts, MAP {
        'action': coalesce(action, 'NA'), 'host': host, 'request': request,
        'scope': coalesce(scope, 'NA'), 'sensitivity_type': sensitivity_type, 'status': status,
        'timestamp': epoch_ms(ts)::VARCHAR, 'user_name': coalesce(user_name, 'NA')} AS attributes
    FROM hbase_audit_monitor
)
SELECT policy_id, line_id, site, 'hbase' AS application, ts,
    'The Policy "' || policy_id || '" has been detected with the below information: '
        || array_to_string(list_transform(
            map_entries(attributes), lambda item: item.key || '="' || item.value || '" '), '')
        AS message,
    to_json(attributes)::VARCHAR AS context
FROM attributed
