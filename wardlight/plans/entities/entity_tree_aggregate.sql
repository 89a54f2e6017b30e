-- Totals per site, cluster and queue, with siblings ranked by their maps.
WITH nodes AS (
    SELECT depth::INT AS depth, site, if(depth > 1, cluster, NULL) AS cluster,
        if(depth > 2, queue, NULL) AS queue, count(*) AS runs,
        coalesce(sum(num_maps), 0)::BIGINT AS sum_maps
    FROM (SELECT *, unnest([1, 2, 3]) AS depth FROM tagged_runs)
    GROUP BY 1, 2, 3, 4
)
SELECT *, (row_number() OVER (
    PARTITION BY [site, cluster][:depth - 1] ORDER BY sum_maps DESC, [site, cluster, queue][depth]
))::INT AS place
FROM nodes
