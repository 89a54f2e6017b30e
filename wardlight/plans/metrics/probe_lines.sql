-- The lines of every text probe, with their words.
SELECT probe_id, site, host, polled_at AS ts, kind, place, line,
    regexp_extract_all(line, '\S+') AS words
FROM host_probes, unnest(string_split(payload, chr(10))) WITH ORDINALITY AS split(line, place)
