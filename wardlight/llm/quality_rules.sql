-- Each document's statistics, and what it loses to the lines that its source keeps repeating.
WITH texts AS MATERIALIZED (
    SELECT doc_id, source, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS w, string_split(body, chr(10)) AS lines,
        count(*) OVER (PARTITION BY source) AS of_source
    FROM documents
), windows AS (
    SELECT doc_id, unnest(list_transform(range(1, len(w) - 1), lambda i: w[i:i + 2])) AS words,
        unnest(range(1, len(w) - 1)) AS i
    FROM texts
), repeats AS (
    SELECT doc_id, count(DISTINCT i + step) AS n
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1), range(3) r(step)
    GROUP BY doc_id
), normal_lines AS (
    SELECT doc_id, source, of_source, length(line) AS chars, regexp_replace(
        regexp_replace(lower(line), '[^\pL\pN]+', '', 'g'), '\pN+', '0', 'g') AS normal
    FROM (SELECT doc_id, source, of_source, unnest(lines) AS line FROM texts)
), removals AS (
    SELECT doc_id, count(*) AS n, sum(chars + 1) AS chars
    FROM (SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, normal) AS sharing
          FROM normal_lines WHERE normal != '')
    WHERE sharing > 20 OR sharing >= 4 AND sharing > 0.05 * of_source
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, length(body) AS total, len(w) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        list_filter(lines, lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS worded,
        coalesce(repeats.n, 0) AS n_repeat_words, coalesce(removals.n, 0) AS n_removed_lines,
        least(coalesce(removals.chars, 0), length(body))::BIGINT AS removed_chars
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN removals USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols,
    len(worded) - len(list_distinct(worded)) AS n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT (base_failed OR removed_chars > 0 AND total - removed_chars < greatest(total / 2, 100))
        AS kept,
    n_removed_lines, removed_chars
FROM measured
