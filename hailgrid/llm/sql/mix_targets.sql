WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [3, 1, 2][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight
    FROM sized
    GROUP BY source
), levels AS (
    -- The size per weight if just the sources that fill up sooner than this one are full.
    SELECT (2 * sum(source_size) OVER unfilled - 0.5 * sum(source_size) OVER ())
        / sum(weight) OVER unfilled AS level
    FROM sources
    WINDOW unfilled AS (ORDER BY source_size / weight DESC)
)
SELECT doc_id, size, source_size,
    least(2 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
