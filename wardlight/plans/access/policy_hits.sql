-- The matches of the newest revisions that are hits, with the count in their window.
WITH newest AS (
    SELECT * FROM policy_matches WHERE replaced_at IS NULL
), counts AS (
    SELECT m.revision_id, m.place, count(*) AS n
    FROM newest m JOIN newest w USING (revision_id, group_text)
    WHERE m.window_sec IS NOT NULL AND w.place <= m.place AND w.ts > m.ts - to_seconds(m.window_sec)
    GROUP BY ALL
)
SELECT m.*, coalesce(counts.n, 1) AS n, coalesce(user_name, 'NA') AS who
FROM newest m LEFT JOIN counts USING (revision_id, place)
WHERE window_sec IS NULL OR counts.n >= min_count
