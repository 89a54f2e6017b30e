-- Login hits of the revisions that were in force when each line arrived.
WITH in_force AS (
    SELECT * FROM policy_matches
    WHERE application = 'security' AND received_at >= modified_at
        AND (received_at < replaced_at) IS NOT FALSE
), counted AS (
    SELECT *, if(window_sec IS NULL, 1, (
        SELECT count(*) FROM in_force w
        WHERE w.revision_id = m.revision_id AND w.group_text = m.group_text
            AND w.place <= m.place AND w.ts > m.ts - to_seconds(m.window_sec))) AS n
    FROM in_force m
)
SELECT policy_id, line_id, revision_id, ts, user_name, n
FROM counted
WHERE window_sec IS NULL OR n >= min_count
