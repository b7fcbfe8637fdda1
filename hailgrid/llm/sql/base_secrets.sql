WITH kinds(rank, kind, pattern, value_group, shortest) AS (
    VALUES
        (1, 'assign',
         '(?i)(password|passwd|secret|token|api_?key)["'']?\x20*[:=]\x20*["'']?([A-Za-z0-9+/_.=-]+)',
         '\2', 12),
        (2, 'access', 'AKIA[A-Z0-9]+', '\0', 18),
        (3, 'hex', '[0-9a-f]+', '\0', 16)
), scanned AS (
    SELECT doc_id, kinds.*, regexp_extract_all(text, pattern) AS matches,
        regexp_split_to_array(text, pattern) AS gaps
    FROM documents, kinds
), pieces AS (
    SELECT * EXCLUDE (matches, gaps), unnest(matches) AS found, unnest(gaps) AS gap,
        generate_subscripts(matches, 1) AS place
    FROM scanned
), spans AS (
    SELECT doc_id, rank, kind, length(found) AS width,
        sum(length(gap || found)) OVER (PARTITION BY doc_id, kind ORDER BY place) AS stop
    FROM pieces
    QUALIFY length(found) >= shortest
        AND length(regexp_replace(found, pattern, value_group)) >= shortest
)
SELECT doc_id, count(*) FILTER (kind = 'assign') AS n_assign,
    count(*) FILTER (kind = 'access') AS n_access, count(*) FILTER (kind = 'hex') AS n_hex,
    sha256(coalesce(
        string_agg(kind || ':' || stop - width || ':' || stop, ',' ORDER BY stop - width, rank), ''
    )) AS base_sha256
FROM documents LEFT JOIN spans USING (doc_id)
GROUP BY doc_id
