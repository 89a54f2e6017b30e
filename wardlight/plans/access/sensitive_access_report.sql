-- Accesses to sensitive data per application, site, day, user and type.
SELECT application, site, (ts AT TIME ZONE 'UTC')::DATE AS access_day,
    coalesce(user_name, 'NA') AS user_name, sensitivity_type, count(*) AS accesses,
    count(*) FILTER (NOT allowed OR status = 'denied') AS refused,
    count(DISTINCT coalesce(src, resource, scope)) AS resources,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM tagged_events
WHERE sensitivity_type <> 'NA' AND origin IS DISTINCT FROM 'user'
GROUP BY ALL
