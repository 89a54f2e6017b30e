-- The tables that each statement names, and the columns that a flat one selects or assigns.
WITH jobs AS (
    SELECT site, job_id, map(list(property_name), list(property_value)) AS conf,
        ' ' || trim(regexp_replace(regexp_replace(conf['hive.query.string'],
            '''[^'']*''|"[^"]*"|--[^\n]*', ' ', 'g'), '\s+', ' ', 'g')) || ' ' AS text
    FROM job_config_extract
    GROUP BY site, job_id
), statements AS (
    SELECT *, replace(upper(split_part(text, ' ', 2)), 'INSERT', 'SELECT') AS command,
        regexp_matches(text, '\( ?select | union | lateral view ', 'i') AS is_partial
    FROM jobs
    WHERE command IN ('SELECT', 'UPDATE', 'DELETE', 'CREATE', 'DROP', 'ALTER')
), named AS (
    SELECT site, job_id, split_part(source, ' ', 1) AS name, split_part(source, ' ', 2) AS alias
    FROM statements, unnest(if(command IN ('SELECT', 'DELETE'),
        regexp_extract_all(text, '(?i) (?:from|join) ([\w.]+(?: \w+)?)', 1),
        [regexp_extract(text, '(?i)(?:update|table(?: if(?: not)? exists)?) ([\w.]+)', 1)]
    )) AS sources(source)
), mentioned AS (
    SELECT site, job_id, string_split(mention, '.') AS parts
    FROM statements, unnest(if(command = 'UPDATE',
        regexp_extract_all(regexp_replace(text, '(?i) where .*', ''), '(\w+) =', 1),
        regexp_extract_all(
            regexp_extract(text, '(?i) select (?:distinct )?(.*?) from ', 1)
                .regexp_replace('(?i)([\w)])(?: as)? \w+(,|$)', '\1\2', 'g')
                .regexp_replace('\w+\(\*?| \* ', ' ', 'g'),
            '[A-Za-z_][\w.]*\*?|\*')
    )) AS mentions(mention)
    WHERE NOT is_partial
)
SELECT DISTINCT s.site, s.job_id,
    concat_ws('/', '', coalesce(conf['hive.current.database'], 'null'), n.name, m.parts[-1])
        AS resource,
    make_timestamp(1000 * coalesce(try_cast(
        regexp_extract(conf['mapreduce.job.cache.files.timestamps'], '\d+') AS BIGINT), -1))
        AT TIME ZONE 'UTC' AS ts,
    coalesce(conf['mapreduce.job.user.name'], 'NA') AS user_name, command, is_partial
FROM statements s JOIN named n USING (site, job_id)
    LEFT JOIN mentioned m ON m.site = s.site AND m.job_id = s.job_id
        AND (len(m.parts) = 1 OR m.parts[1] IN (n.alias, n.name))
