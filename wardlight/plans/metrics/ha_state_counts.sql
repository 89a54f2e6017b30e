-- Masters by the state in their last probe of each minute.
WITH states AS (
    SELECT site, cluster, if(kind = 'rm_info', 'resourcemanager', 'namenode') AS component,
        date_trunc('minute', polled_at) AS minute_start,
        if(kind = 'rm_info',
            json_extract_string(try_cast(payload AS JSON), '$.clusterInfo.haState') = 'ACTIVE',
            (SELECT json_extract_string(bean, '/tag.HAState') = 'active' FROM name_node_beans b
                WHERE b.probe_id = p.probe_id AND name = 'Hadoop:service=NameNode,name=FSNamesystem'
                ORDER BY bean_pos LIMIT 1)) AS is_active
    FROM host_probes p
    WHERE kind IN ('namenode_jmx', 'rm_info')
    QUALIFY probe_id = max(probe_id) OVER (PARTITION BY site, cluster, kind, minute_start, host)
)
SELECT site, cluster, component, minute_start, count(*) AS total_hosts,
    count(*) FILTER (is_active) AS active_hosts, count(*) FILTER (NOT is_active) AS standby_hosts,
    count(*) FILTER (is_active IS NULL) AS failed_hosts
FROM states
GROUP BY ALL
