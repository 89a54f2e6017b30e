-- The ten pairs of site and user that read the most bytes.
SELECT site, user_name,
    (row_number() OVER (ORDER BY sum(bytes_read) DESC NULLS LAST, site, user_name))::INT AS place,
    count(*) AS runs, sum(bytes_read)::BIGINT AS sum_bytes
FROM tagged_runs
GROUP BY site, user_name
QUALIFY place <= 10
