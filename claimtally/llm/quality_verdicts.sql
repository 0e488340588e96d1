WITH texts AS (
    SELECT *, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
    FROM (
        SELECT doc_id, start
        FROM (SELECT doc_id, words, unnest(generate_series(1, len(words) - 2)) AS start FROM texts)
        QUALIFY count(*) OVER (PARTITION BY doc_id, words[start:start + 2]) > 1
    ), range(3) AS steps (step)
    GROUP BY doc_id
),
lines AS (
    SELECT
        *,
        regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words,
        translate(
            array_to_string(words, ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ123456789',
            'abcdefghijklmnopqrstuvwxyz000000000'
        ) AS normal_line
    FROM (SELECT doc_id, source, md5(text) AS version, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE len(words) > 0
),
hosts AS (
    SELECT source, count(DISTINCT [text]) AS host_docs FROM texts GROUP BY source
),
line_totals AS (
    SELECT
        doc_id,
        count(*) - count(DISTINCT line) AS n_dup_lines,
        sum(len(words)) FILTER (line_docs > 5 AND 100 * line_docs > host_docs) AS boilerplate_words
    FROM (
        SELECT *, count(DISTINCT version) OVER (PARTITION BY source, normal_line) AS line_docs FROM lines
    ) AS counted
    JOIN hosts ON hosts.source IS NOT DISTINCT FROM counted.source
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(coalesce(text, ''), '[#*\x24%&|<>]')) AS n_symbols,
    coalesce(n_dup_lines, 0) AS n_dup_lines,
    coalesce(n_repeat_words, 0) AS n_repeat_words,
    n_words < 50 OR 100 * coalesce(n_repeat_words, 0) > 50 * n_words AS base_failed,
    NOT base_failed AND 2 * coalesce(boilerplate_words, 0) <= n_words AS kept,
    coalesce(boilerplate_words, 0)::BIGINT AS removed_words
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN line_totals USING (doc_id)
