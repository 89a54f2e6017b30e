-- Ten-minute periods whose per-minute call-queue peaks average over 100.
WITH peaks AS (
    SELECT site, cluster, date_trunc('minute', ts) AS minute_start, max(value) AS peak
    FROM finite_readings
    WHERE metric = 'hadoop.namenode.rpc.callqueuelength'
    GROUP BY ALL
)
SELECT site, cluster, time_bucket(INTERVAL 10 MINUTE, minute_start) AS period_start,
    count(*) AS peak_count, avg(peak) AS avg_peak, min(peak) AS min_peak
FROM peaks
GROUP BY ALL
HAVING avg_peak > 100
