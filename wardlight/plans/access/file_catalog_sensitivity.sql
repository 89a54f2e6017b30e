-- Listed paths with their own type and the types of the rules below them.
WITH rules AS (SELECT * FROM sensitivity_rules WHERE kind = 'hdfs')
SELECT resource_id, site, resource,
    (SELECT r.sensitivity_type FROM rules r WHERE r.site = c.site AND r.resource = c.resource
        ORDER BY r.rule_id LIMIT 1) AS sensitivity_type,
    (SELECT coalesce(list_sort(list_distinct(list(r.sensitivity_type))), []) FROM rules r
        WHERE r.site = c.site AND r.resource <> c.resource
            AND starts_with(r.resource, c.resource || if(ends_with(c.resource, '/'), '', '/')))
        AS child_types
FROM resource_catalog c
WHERE kind = 'hdfs'
