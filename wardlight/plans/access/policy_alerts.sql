-- The hits that pass their policy's throttle for their user.
WITH RECURSIVE kept(policy_id, who, place, ts) AS (
    SELECT policy_id, who, min(place), min(ts)
    FROM policy_hits
    WHERE alert_dedup_min > 0
    GROUP BY ALL
    UNION ALL
    SELECT policy_id, who, min(h.place), min(h.ts)
    FROM kept k JOIN policy_hits h USING (policy_id, who)
    WHERE h.ts >= k.ts + to_minutes(h.alert_dedup_min)
    GROUP BY ALL
)
SELECT * FROM policy_hits SEMI JOIN kept USING (policy_id, place)
UNION ALL
SELECT * FROM policy_hits WHERE coalesce(alert_dedup_min, 0) = 0
