-- Groups of near duplicates, from the exact similarity of all documents that share a shingle.
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a.doc_id AS source, b.doc_id AS target
    FROM shingles a JOIN shingles b USING (shingle)
    JOIN sizes of_a ON of_a.doc_id = a.doc_id JOIN sizes of_b ON of_b.doc_id = b.doc_id
    GROUP BY a.doc_id, b.doc_id, of_a.n, of_b.n
    HAVING 100 * count(*) >= 85 * (of_a.n + of_b.n - count(*))
), reach AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, target FROM reach JOIN links ON source = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
