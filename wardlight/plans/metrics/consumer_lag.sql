-- Latest minus consumed offsets, from each minute's last readable probes.
WITH polls AS (
    SELECT probe_id, kind, site, cluster, date_trunc('minute', polled_at) AS minute_start,
        json_extract_string(try_cast(payload AS JSON), 'topic') AS topic,
        if(kind = 'latest_offsets', '', json_extract_string(try_cast(payload AS JSON), 'group'))
            AS consumer_group,
        try_cast(json_extract(try_cast(payload AS JSON), 'offsets') AS MAP(VARCHAR, BIGINT))
            AS offsets
    FROM host_probes
    WHERE kind IN ('consumed_offsets', 'latest_offsets')
), counted AS (
    SELECT * FROM polls
    WHERE topic IS NOT NULL AND consumer_group IS NOT NULL AND offsets IS NOT NULL
    QUALIFY probe_id = max(probe_id) OVER (
        PARTITION BY kind, site, cluster, topic, minute_start, consumer_group)
), consumed AS (
    SELECT *, unnest(map_entries(offsets)) AS entry FROM counted WHERE kind = 'consumed_offsets'
)
SELECT site, cluster, topic, c.consumer_group, try_cast(entry.key[11:] AS INT) AS partition_no,
    minute_start, entry.value AS consumed_offset, l.offsets[entry.key[11:]] AS latest_offset,
    if(latest_offset = -1, -1, latest_offset - consumed_offset) AS lag_messages
FROM consumed c LEFT JOIN (FROM counted WHERE kind = 'latest_offsets') l
    USING (site, cluster, topic, minute_start)
WHERE regexp_full_match(entry.key, 'partition_\d+')
