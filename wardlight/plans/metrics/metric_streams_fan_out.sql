-- The messages of three topics, as delivered, in each branch that takes them.
WITH routed AS (
    SELECT event_id, topic, host, metric, ts, value, true AS store,
        topic = 'metrics_1' AND isfinite(value) AND value > 100 AS high,
        metric = 'hadoop.namenode.dfs.missingblocks' AND isfinite(value) AND value >= 1 AS alert
    FROM metric_events
    WHERE topic IN ('metrics_1', 'metrics_2', 'metrics_3')
)
SELECT branch, event_id, topic, host, metric, ts, value
FROM routed UNPIVOT (taken FOR branch IN (store, high, alert))
WHERE taken
