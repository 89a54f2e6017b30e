-- Every job as its last usable detail page shows it.
WITH shown AS (
    SELECT site, job_id, fetch_id, json_transform(
        json_extract(try_cast(body AS JSON), '$.jobs.job[0]'),
        '{"name": "VARCHAR", "user": "VARCHAR", "state": "VARCHAR", "startTime": "BIGINT",
          "finishTime": "BIGINT", "mapsTotal": "INT", "mapsCompleted": "INT", "reducesTotal": "INT",
          "reducesCompleted": "INT", "failedMapAttempts": "INT"}') AS job
    FROM job_pages
    WHERE kind = 'detail_json' AND job_id IS NOT NULL
)
SELECT site, job_id, fetch_id, job.name AS job_name, job.user AS user_name, job.state AS state,
    make_timestamp(nullif(job.startTime, 0) * 1000) AT TIME ZONE 'UTC' AS started_at,
    make_timestamp(nullif(job.finishTime, 0) * 1000) AT TIME ZONE 'UTC' AS finished_at,
    job.mapsTotal AS maps_total, job.mapsCompleted AS maps_completed,
    job.reducesTotal AS reduces_total, job.reducesCompleted AS reduces_completed,
    job.failedMapAttempts AS failed_map_attempts
FROM shown
WHERE job IS NOT NULL
QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY site, job_id)
