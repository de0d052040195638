-- Of equal payloads of 100 bytes or more, all but the one with the least page_id are revisits of that one.
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
),
compared AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS original,
           payload_bytes >= 100 AND page_id > original AS is_revisit
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_revisit THEN original END AS refers_to
FROM compared
