-- The counters on every job's last usable counter page.
WITH chosen AS (
    SELECT *
    FROM job_pages
    WHERE job_id IS NOT NULL AND CASE kind
        WHEN 'counters_json' THEN json_type(try_cast(body AS JSON), 'jobCounters') = 'OBJECT'
        WHEN 'counters_html' THEN body LIKE '%<table id="counters"%</table>%' END
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY site, job_id)
), linked AS (
    SELECT site, job_id, regexp_extract(replace(link, '&amp;', '&'),
        '/([^/"]*)/[^/"]*">([^<]*)</a></td><td>([^<]*)</td><td>([^<]*)</td><td>([^<]*)',
        ['counter_group', 'name', 'maps', 'reduces', 'total']) AS cell
    FROM chosen, unnest(regexp_extract_all(body, '(?s)singlejobcounter.*?</tr>')) AS links(link)
    WHERE kind = 'counters_html'
)
SELECT site, job_id, json_extract_string(listed, 'counterGroupName') AS counter_group,
    json_extract_string(counter, 'name') AS counter_name,
    try_cast(json_extract_string(counter, 'mapCounterValue') AS BIGINT) AS map_value,
    try_cast(json_extract_string(counter, 'reduceCounterValue') AS BIGINT) AS reduce_value,
    try_cast(json_extract_string(counter, 'totalCounterValue') AS BIGINT) AS total_value
FROM chosen,
    unnest(json_extract(try_cast(body AS JSON), '$.jobCounters.counterGroup[*]')) AS g(listed),
    unnest(json_extract(listed, '$.counter[*]')) AS c(counter)
UNION ALL
SELECT site, job_id, cell.counter_group, cell.name,
    try_cast(translate(cell.maps, ', ', '') AS BIGINT),
    try_cast(translate(cell.reduces, ', ', '') AS BIGINT),
    try_cast(translate(cell.total, ', ', '') AS BIGINT)
FROM linked
