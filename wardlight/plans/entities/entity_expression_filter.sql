-- Runs whose share of busy processor time is above a quarter of pi.
WITH usable AS (
    SELECT *, num_maps::DOUBLE AS maps, num_reduces::DOUBLE AS reduces,
        if(isfinite(cpu_sec), cpu_sec, NULL) AS cpu,
        if(isfinite(slack_sec), slack_sec, NULL) AS slack
    FROM job_runs
)
SELECT run_id, cpu * 1000 / nullif(duration_ms * (maps + reduces), 0) AS cpu_share,
    greatest(maps, 3 * reduces) + least(cpu, 10000) / nullif(abs(slack), 0) AS pressure,
    (slack_sec < 0)::DOUBLE AS overdue
FROM usable
WHERE cpu_share > pi() / 4
