-- Every bean of every well-formed name-node probe.
SELECT probe_id, site, host, polled_at AS ts, (place - 1)::INT AS bean_pos, bean,
    json_extract_string(bean, 'name') AS name
FROM host_probes,
    unnest(json_extract(try_cast(payload AS JSON), '$.beans[*]')) WITH ORDINALITY AS b(bean, place)
WHERE kind = 'namenode_jmx'
