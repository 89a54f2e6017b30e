-- One row per user, active minute and counted command, zeros included.
SELECT site, user_name, date_trunc('minute', ts) AS period_start, name AS cmd, feature,
    (count(*) FILTER (e.cmd = name))::DOUBLE AS calls
FROM hdfs_audit_ingest e, unnest([
    'getfileinfo', 'open', 'listStatus', 'setTimes', 'setPermission', 'rename', 'mkdirs', 'create',
    'setReplication', 'contentSummary', 'delete', 'setOwner', 'fsck'
]) WITH ORDINALITY AS counted(name, feature)
GROUP BY site, user_name, period_start, name, feature
