-- The properties on each Hive job's first usable page, in the markup that the job manager writes.
WITH chosen AS (
    SELECT *, if(kind = 'conf_xml',
        regexp_extract_all(replace(body, '<value/>', '<value></value>'), '(?s)<name>.*?</value>'),
        regexp_extract_all(regexp_extract(body, '(?s)<table id="conf".*?</table>'),
            '(?s)<tr>\s*<td>.*?</td>\s*<td>.*?</td>')) AS entries
    FROM job_pages
    WHERE job_id IS NOT NULL AND CASE kind
        WHEN 'conf_xml' THEN regexp_full_match(body, '(?s)(<\?xml[^>]*>)?\s*<conf>.*</conf>\s*')
        WHEN 'conf_html' THEN body LIKE '%<table id="conf"%</table>%' END
    QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY site, job_id)
), decoded AS (
    SELECT site, job_id, fetch_id, place, list_transform(
        regexp_extract_all(entry, '<(?:name|value|td)>([^<]*)<', 1),
        lambda text: if(kind = 'conf_xml', text, trim(regexp_replace(text, '\s+', ' ', 'g')))
            .replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
            .replace('&#x27;', '''').replace('&amp;', '&')) AS texts
    FROM chosen, unnest(entries) WITH ORDINALITY AS listed(entry, place)
)
SELECT site, job_id, texts[1] AS property_name, arg_max(texts[2], place) AS property_value, fetch_id
FROM decoded
GROUP BY site, job_id, texts[1], fetch_id
QUALIFY bool_or(texts[1] = 'hive.query.string') OVER (PARTITION BY fetch_id)
