-- The numeric attributes of the beans in the monitored domains.
WITH monitored AS (
    SELECT *, nullif(json_extract_string(bean, '/tag.Context'), '') AS context,
        array_to_string(list_transform(string_split(name[instr(name, ':') + 1:], ','), lambda pair:
            coalesce(if(starts_with(pair, 'name='), context, NULL), pair[instr(pair, '=') + 1:])
        ), '.') AS prefix
    FROM name_node_beans
    WHERE regexp_full_match(name, '(?i)(hadoop|java\.lang):[^=,]+=[^,]*(,[^=,]+=[^,]*)*')
)
SELECT probe_id, bean_pos, attribute, site, host, ts,
    lower('hadoop.' || replace(prefix, ' ', '') || '.' || attribute) AS metric,
    try_cast(json_extract_string(bean, '/' || attribute) AS DOUBLE) AS value
FROM (SELECT *, unnest(json_keys(bean)) AS attribute FROM monitored)
WHERE NOT starts_with(attribute, 'tag') AND isfinite(value)
