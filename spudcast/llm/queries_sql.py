"""What some corpus queries return, stated plainly for DuckDB. The tests compare the two."""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, shingle
    FROM (SELECT doc_id, n, place, string_agg(word, ' ') OVER (
              PARTITION BY doc_id ORDER BY place
              ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
          FROM words)
    WHERE place = 0 OR place + 5 <= n
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
), components AS (
    SELECT doc_id, min(reached) AS component_id FROM reachable GROUP BY doc_id
)
SELECT doc_id, n_shingles, component_id, count(*) OVER (PARTITION BY component_id) AS group_size
FROM sizes JOIN components USING (doc_id)
"""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM (SELECT doc_id, source, unnest(parts) AS line, unnest(range(len(parts))) AS place
          FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents))
), spread AS (
    SELECT content, content <> '' AND count(DISTINCT source) >= 10 AS widespread
    FROM lines GROUP BY content
), cleaned AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT widespread), '') AS text,
           count(*) FILTER (widespread) AS n_removed
    FROM lines JOIN spread USING (content) GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), runs AS (
    SELECT doc_id, item_id, place, list(word) OVER (
        PARTITION BY doc_id, item_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (SELECT doc_id, item_id, unnest(words) AS word, unnest(range(len(words))) AS place
          FROM texts)
), item_windows AS (
    SELECT item_id, run FROM runs WHERE item_id IS NOT NULL AND (place = 0 OR len(run) = 10)
), document_windows AS (
    SELECT doc_id, place, run[:width] AS run
    FROM runs JOIN (SELECT DISTINCT len(run) AS width FROM item_windows) ON width <= len(run)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + len(run))) AS hit
    FROM document_windows JOIN item_windows USING (run)
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
