-- Every policy revision with its status, and the time at which a higher one replaced it.
WITH known AS (
    SELECT *, CASE application
        WHEN 'hdfs' THEN ['user_name', 'host', 'cmd', 'src', 'dst', 'allowed', 'sensitivity_type',
            'security_zone']
        WHEN 'hive' THEN ['user_name', 'command', 'resource', 'sensitivity_type']
        WHEN 'hbase' THEN ['user_name', 'host', 'request', 'action', 'scope', 'status',
            'sensitivity_type']
        WHEN 'security' THEN ['user_name', 'allowed']
        WHEN 'cql' THEN ['user_name', 'host', 'source', 'category', 'query_type', 'ks', 'cf',
            'operation', 'masked_columns', 'other_columns'] END AS fields
    FROM alert_policies
), faults AS (
    SELECT revision_id,
        bool_or((c.field IN fields AND c.value IS NOT NULL AND c.op IN
            ('eq', 'ne', 'contains', 'regex', 'ieq', 'icontains', 'iregex')) IS NOT TRUE)
            AS bad_condition,
        bool_or(c.op LIKE '%regex' AND try(regexp_matches('', c.value)) IS NULL) AS bad_pattern
    FROM known, unnest(conditions) AS listed(c)
    GROUP BY revision_id
)
SELECT k.* EXCLUDE (fields),
    CASE WHEN fields IS NULL THEN 'application' WHEN bad_condition THEN 'condition'
        WHEN bad_pattern THEN 'pattern'
        WHEN window_sec IS NOT NULL
            AND (window_sec > 0 AND min_count IS NOT NULL AND group_field IN fields) IS NOT TRUE
            THEN 'window' END AS reason,
    CASE WHEN NOT enabled THEN 'disabled' WHEN reason IS NULL THEN 'active' ELSE 'invalid' END
        AS policy_status,
    (SELECT min(later.modified_at) FROM alert_policies later
        WHERE later.policy_id = k.policy_id AND later.revision_id > k.revision_id) AS replaced_at
FROM known k LEFT JOIN faults USING (revision_id)
