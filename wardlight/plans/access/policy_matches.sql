-- Events with each runnable policy revision of their site whose conditions they meet.
WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY ts, line_id, origin, job_id, resource) AS place,
        to_json(e) AS fields
    FROM tagged_events e
), runnable AS (
    SELECT * FROM checked_revisions WHERE policy_status = 'active'
), tested AS (
    SELECT place, revision_id, c.field AS field, c.op AS op, c.value AS operand,
        coalesce(json_extract_string(fields, c.field), 'NA') AS text
    FROM numbered JOIN (SELECT *, unnest(conditions) AS c FROM runnable) USING (application, site)
), unmet AS (
    SELECT place, revision_id
    FROM tested
    GROUP BY place, revision_id, field
    HAVING NOT bool_or(CASE op
        WHEN 'eq' THEN text = operand WHEN 'ne' THEN text <> operand
        WHEN 'contains' THEN contains(text, operand)
        WHEN 'regex' THEN regexp_full_match(text, operand)
        WHEN 'ieq' THEN lower(text) = lower(operand)
        WHEN 'icontains' THEN contains(lower(text), lower(operand))
        ELSE regexp_full_match(text, operand, 'i') END)
)
SELECT e.* EXCLUDE (fields), p.* EXCLUDE (application, site, conditions),
    coalesce(json_extract_string(fields, group_field), 'NA') AS group_text
FROM numbered e JOIN runnable p USING (application, site) ANTI JOIN unmet USING (place, revision_id)
