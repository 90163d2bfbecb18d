"""Reference DuckDB SQL for the deduplication queries over `documents`, used to compute expected results in tests.

The queries favour clarity over scalability: they produce a row per window and compare all documents sharing a shingle.
"""

REPEATED_BYTES_SQL = r"""
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS data FROM documents),
places AS (
    SELECT doc_id, place, data[place:place + 49] AS ahead
    FROM (SELECT *, unnest(generate_series(1, octet_length(data))) AS place FROM texts)
),
repeats AS (
    SELECT doc_id, place, ahead[1:1] AS byte,
        octet_length(ahead) = 50 AND doc_id > min(doc_id) OVER (PARTITION BY ahead) AS is_repeat
    FROM places
),
covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM repeats
),
runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered
)
SELECT
    doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(hex(byte), '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM texts LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
"""

REPEATED_WORDS_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS list FROM documents)
),
windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS ahead
    FROM words
),
repeats AS (
    SELECT doc_id, place, word,
        len(ahead) = 20 AND row_number() OVER (PARTITION BY ahead ORDER BY doc_id, place) > 1 AS is_repeat
    FROM windows
),
covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM repeats
)
SELECT
    doc_id, count(place) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
    text_sha256
FROM (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
WINDOW copies AS (PARTITION BY text_sha256)
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest([words[i:i + 4] FOR i IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered)
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a.doc_id AS here, b.doc_id AS there
    FROM (FROM shingles JOIN sizes USING (doc_id)) AS a
    JOIN (FROM shingles JOIN sizes USING (doc_id)) AS b USING (shingle)
    GROUP BY here, there, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
),
reached(doc_id, here) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, there FROM reached JOIN links USING (here)
)
SELECT doc_id, n_shingles, min(here) AS component_id, doc_id = min(here) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""
