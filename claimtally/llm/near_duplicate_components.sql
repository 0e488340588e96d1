WITH RECURSIVE split AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start:start + 3], ' ') AS shingle
    FROM (
        SELECT *, unnest(generate_series(1, greatest(len(words) - 3, 1))) AS start
        FROM split
        WHERE len(words) > 0
    )
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM split LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
links AS (
    SELECT one_id, other_id
    FROM (
        SELECT one.doc_id AS one_id, other.doc_id AS other_id, count(*) AS shared
        FROM shingles AS one JOIN shingles AS other USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes AS one ON one.doc_id = one_id
    JOIN sizes AS other ON other.doc_id = other_id
    WHERE 100 * shared >= 80 * (one.n_shingles + other.n_shingles - shared)
),
reachable AS (
    SELECT doc_id, doc_id AS reached_id FROM documents
    UNION
    SELECT doc_id, other_id FROM reachable JOIN links ON one_id = reached_id
)
SELECT doc_id, n_shingles, min(reached_id) AS component_id, doc_id = min(reached_id) AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
