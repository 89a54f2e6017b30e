-- The newest zone entry that had been polled when each event arrived.
SELECT e.line_id, e.received_at, e.host, z.entry_id,
    coalesce(z.security_zone, 'NA') AS security_zone
FROM hdfs_audit_ingest e LEFT JOIN ip_zones z
    ON z.iphost = e.host AND z.updated_at <= date_trunc('minute', e.received_at)
QUALIFY row_number() OVER (PARTITION BY e.line_id ORDER BY z.entry_id DESC) = 1
