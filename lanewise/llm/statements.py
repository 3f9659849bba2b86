"""Naive DuckDB reference implementations, used in tests to check the queries expressible in SQL."""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(w[i:i + 3], ' ') FOR i IN generate_series(1, greatest(len(w) - 3, 1))]
    ) AS shingle
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n + b.n - common)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM sizes
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id)
GROUP BY doc_id, n
"""

BENCHMARK_OVERLAP_SQL = r"""
WITH words AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
), widths AS (
    SELECT DISTINCT least(len(w), 13) AS width FROM words WHERE is_item AND len(w) > 0
), windows AS (
    SELECT is_item, id, width, unnest(starts) AS start,
        unnest([array_to_string(w[i:i + width - 1], ' ') FOR i IN starts]) AS phrase
    FROM (SELECT *, generate_series(1, len(w) - width + 1) AS starts FROM words, widths)
    WHERE NOT is_item OR width = least(len(w), 13)
), hits AS (
    SELECT doc.id, item.id::varchar AS item, unnest(range(doc.start, doc.start + doc.width)) AS word
    FROM windows doc JOIN windows item USING (phrase)
    WHERE item.is_item AND NOT doc.is_item
)
SELECT
    id AS doc_id,
    n_words,
    count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT id, len(w) AS n_words FROM words WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
"""

HAMMING_NEIGHBORS_SQL = """
WITH codes AS (
    SELECT vec_id,
        [i FOR i IN generate_series(1, len(embedding))
            IF embedding[i] > 0 AND NOT isnan(embedding[i])] AS ones
    FROM embeddings WHERE len(embedding) > 0
), distances AS (
    SELECT q.vec_id AS query_id, c.vec_id AS neighbor_id,
        (len(q.ones) + len(c.ones) - 2 * len(list_intersect(q.ones, c.ones)))::int AS distance
    FROM codes q, codes c WHERE q.vec_id % 100 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id))::int AS rank,
    neighbor_id, distance
FROM distances
QUALIFY rank <= 10
"""
