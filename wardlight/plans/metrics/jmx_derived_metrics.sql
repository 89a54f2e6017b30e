-- States, percentages and journal positions from four of the name node's beans.
WITH beans AS (
    SELECT * REPLACE (name[30:] AS name)
    FROM name_node_beans b
    WHERE starts_with(name, 'Hadoop:service=NameNode,name=')
    QUALIFY bean_pos = min(bean_pos) OVER (PARTITION BY probe_id, b.name)
), ratios(name, metric, part, whole) AS (
    VALUES
        ('FSNamesystemState', 'fsnamesystemstate.capacityusage', 'CapacityUsed', 'CapacityTotal'),
        ('JvmMetrics', 'jvm.memheapusedusage', 'MemHeapUsedM', 'MemHeapMaxM'),
        ('JvmMetrics', 'jvm.memheapcommittedusage', 'MemHeapCommittedM', 'MemHeapMaxM'),
        ('JvmMetrics', 'jvm.memnonheapusedusage', 'MemNonHeapUsedM', 'MemNonHeapMaxM'),
        ('JvmMetrics', 'jvm.memnonheapcommittedusage', 'MemNonHeapCommittedM', 'MemNonHeapMaxM')
), derived AS (
    SELECT beans.*, metric, round((100 * try_cast(json_extract_string(bean, part) AS DOUBLE)
        / nullif(try_cast(json_extract_string(bean, whole) AS DOUBLE), 0)), 2) AS value
    FROM beans JOIN ratios USING (name)
    UNION ALL
    SELECT *, 'fsnamesystem.hastate',
        (json_extract_string(bean, '/tag.HAState') <> 'active')::DOUBLE
    FROM beans WHERE name = 'FSNamesystem'
    UNION ALL
    SELECT *, 'fsnamesystemstate.fsstate',
        (json_extract_string(bean, 'FSState') = 'safeMode')::DOUBLE
    FROM beans WHERE name = 'FSNamesystemState'
    UNION ALL
    SELECT beans.*, 'journaltransaction.' || lower(member), try_cast(json_extract_string(
        try_cast(json_extract_string(bean, 'JournalTransactionInfo') AS JSON), member) AS DOUBLE)
    FROM beans, unnest(['LastAppliedOrWrittenTxId', 'MostRecentCheckpointTxId']) AS wanted(member)
    WHERE name = 'NameNodeInfo'
)
SELECT probe_id, 'hadoop.namenode.' || metric AS metric, site, host, ts, value
FROM derived
WHERE isfinite(value)
