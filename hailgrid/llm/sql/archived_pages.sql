WITH payloads AS (
    SELECT *, coalesce(html, '') AS payload,
        if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY html), page_id) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(original = page_id, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to, url
FROM payloads
