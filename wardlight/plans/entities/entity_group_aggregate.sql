-- Aggregates per cluster and queue.
SELECT cluster, queue, count(*) AS runs, sum(num_maps)::BIGINT AS sum_maps,
    avg(num_maps) AS avg_maps, min(num_maps) AS min_maps, max(num_maps) AS max_maps,
    max(slack_sec) FILTER (NOT isnan(slack_sec)) AS max_slack,
    sum((num_maps::DOUBLE + num_reduces) * duration_ms / 1000) AS task_sec
FROM tagged_runs
GROUP BY ALL
