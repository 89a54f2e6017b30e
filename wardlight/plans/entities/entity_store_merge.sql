-- The runs after applying each one's changes one by one.
WITH RECURSIVE feed AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY change_id) AS step
    FROM (SELECT DISTINCT * FROM job_run_changes WHERE op IN ('CREATE', 'UPDATE', 'DELETE'))
), states AS (
    SELECT 0::BIGINT AS step, r.run_id IS NOT NULL AS present, ids.run_id, r.* EXCLUDE (run_id)
    FROM (SELECT run_id FROM job_runs UNION SELECT run_id FROM feed) ids
        LEFT JOIN job_runs r ON r.run_id = ids.run_id
    UNION ALL
    SELECT c.step, c.op <> 'DELETE', c.run_id,
        coalesce(c.ts, if(patches, s.ts, NULL)),
        coalesce(c.site, if(patches, s.site, NULL)),
        coalesce(c.cluster, if(patches, s.cluster, NULL)),
        coalesce(c.queue, if(patches, s.queue, NULL)),
        coalesce(c.user_name, if(patches, s.user_name, NULL)),
        coalesce(c.job_name, if(patches, s.job_name, NULL)),
        coalesce(c.status, if(patches, s.status, NULL)),
        coalesce(c.num_maps, if(patches, s.num_maps, NULL)),
        coalesce(c.num_reduces, if(patches, s.num_reduces, NULL)),
        coalesce(c.bytes_read, if(patches, s.bytes_read, NULL)),
        coalesce(c.duration_ms, if(patches, s.duration_ms, NULL)),
        coalesce(c.cpu_sec, if(patches, s.cpu_sec, NULL)),
        coalesce(c.slack_sec, if(patches, s.slack_sec, NULL))
    FROM states s JOIN feed c ON c.run_id = s.run_id AND c.step = s.step + 1,
        LATERAL (SELECT s.present AND c.op = 'UPDATE' AS patches)
)
SELECT * EXCLUDE (step, present)
FROM states
QUALIFY step = max(step) OVER (PARTITION BY run_id) AND present
