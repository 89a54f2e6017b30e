-- The first listing of every running or recently finished MapReduce job.
WITH listed AS (
    SELECT site, fetched_at, fetch_id, place, json_extract_string(app, 'id') AS id,
        json_extract_string(app, 'user') AS user_name, json_extract_string(app, 'state') AS state,
        try_cast(json_extract_string(app, 'finishedTime') AS BIGINT) AS finished_ms
    FROM job_pages, unnest(json_extract(try_cast(body AS JSON), '$.apps.app[*]'))
        WITH ORDINALITY AS apps(app, place)
    WHERE kind = 'app_list' AND json_extract_string(app, 'applicationType') = 'MAPREDUCE'
)
SELECT site, 'job' || id[12:] AS job_id, user_name, state, fetched_at AS first_seen, fetch_id
FROM listed
WHERE starts_with(id, 'application')
    AND (state = 'RUNNING' OR finished_ms * 1000 > epoch_us(fetched_at - INTERVAL 120 MINUTE))
QUALIFY row_number() OVER (PARTITION BY site, id ORDER BY fetched_at, fetch_id, place) = 1
