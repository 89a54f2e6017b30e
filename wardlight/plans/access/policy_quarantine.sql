-- The status of every policy, with the number of hits of active file-system policies.
SELECT policy_id, revision_id, site, application, policy_status AS status, reason,
    CASE WHEN application = 'hdfs' AND policy_status = 'active'
        THEN (SELECT count(*) FROM policy_hits h WHERE h.policy_id = r.policy_id) END AS hits
FROM checked_revisions r
WHERE replaced_at IS NULL
