-- Listed Hive and HBase names with their own type and the types of the rules below them.
WITH compared AS (
    SELECT c.resource_id, r.rule_id, r.sensitivity_type,
        coalesce(try(regexp_full_match(c.resource, r.resource)), false) AS fits,
        starts_with(r.resource, c.resource || if(kind = 'hive', '/', ':')) AS is_below
    FROM resource_catalog c JOIN sensitivity_rules r USING (site, kind)
    WHERE kind IN ('hive', 'hbase')
), types AS (
    SELECT resource_id, first(sensitivity_type ORDER BY rule_id) FILTER (fits) AS sensitivity_type,
        list(sensitivity_type) FILTER (is_below AND NOT fits) AS below
    FROM compared
    GROUP BY resource_id
)
SELECT resource_id, site, kind, resource, sensitivity_type,
    coalesce(list_sort(list_distinct(below)), []) AS child_types
FROM resource_catalog LEFT JOIN types USING (resource_id)
WHERE kind IN ('hive', 'hbase')
