-- Job runs with their missing tags read as "unassigned".
SELECT * REPLACE (
    coalesce(site, 'unassigned') AS site, coalesce(cluster, 'unassigned') AS cluster,
    coalesce(queue, 'unassigned') AS queue, coalesce(user_name, 'unassigned') AS user_name)
FROM job_runs
