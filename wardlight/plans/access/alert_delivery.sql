-- HBase and login alerts per channel, with mail throttled once more.
WITH RECURSIVE entries AS (
    SELECT *, unnest(json_extract(try_cast(notifications AS JSON), '$[*]')) AS entry
    FROM policy_alerts
    WHERE application IN ('hbase', 'security')
), addressed AS (
    SELECT DISTINCT channel, policy_id, line_id, site, ts, user_name, who, place,
        if(channel = 'email', coalesce(email_dedup_min, 0), 0) AS gap
    FROM entries, unnest(['email', 'kafka', 'store']) AS offered(channel)
    WHERE json_type(entry) = 'OBJECT'
        AND coalesce(json_extract_string(entry, 'notificationType') = channel, channel <> 'kafka')
), kept(policy_id, who, place, ts) AS (
    SELECT policy_id, who, min(place), min(ts) FROM addressed WHERE gap > 0 GROUP BY ALL
    UNION ALL
    SELECT policy_id, who, min(a.place), min(a.ts)
    FROM kept k JOIN addressed a USING (policy_id, who)
    WHERE a.gap > 0 AND a.ts >= k.ts + to_minutes(a.gap)
    GROUP BY ALL
)
SELECT channel, policy_id, line_id, site, ts, user_name
FROM addressed a
WHERE gap = 0 OR EXISTS (FROM kept k WHERE k.policy_id = a.policy_id AND k.place = a.place)
