WITH texts AS (
    SELECT doc_id AS id, false AS is_item, text FROM documents
    UNION ALL
    SELECT item_id, true, text FROM benchmark
), split AS (
    SELECT id, is_item, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), numbered AS (
    SELECT id, is_item, len(words) AS n, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ten AS phrase
    FROM numbered
    WINDOW ten AS (PARTITION BY id, is_item ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), wanted AS (
    SELECT id::VARCHAR AS item, phrase, least(n, 10) AS width
    FROM windows
    WHERE is_item AND place <= greatest(n - 9, 1)
), offered AS (
    SELECT id, place, width, array_to_string(split(phrase, ' ')[:width], ' ') AS phrase
    FROM windows, (SELECT DISTINCT width FROM wanted)
    WHERE NOT is_item
), hits AS (
    SELECT id, item, unnest(range(place, place + width)) AS covered
    FROM offered JOIN wanted USING (phrase, width)
)
SELECT id AS doc_id, coalesce(max(len(words)), 0) AS n_words, count(DISTINCT covered) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id
