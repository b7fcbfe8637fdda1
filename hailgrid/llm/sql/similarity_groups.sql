WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER t, lead(word, 2) OVER t) AS shingle
    FROM numbered
    WINDOW t AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)
), sets AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM sets a JOIN sets b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT links.doc_id, reached
    FROM links JOIN reachable ON reachable.doc_id = other AND reached < links.doc_id
)
SELECT doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.doc_id = d.doc_id) AS n_shingles,
    (SELECT min(reached) FROM reachable WHERE reachable.doc_id = d.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = d.doc_id) AS n_links
FROM documents d
