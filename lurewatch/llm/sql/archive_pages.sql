WITH hashed AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original_id
    FROM pages
), in_fives AS (
    SELECT *, [(('0x' || substr(digest, i // 8 * 10 + 1, 10))::BIGINT >> (35 - i % 8 * 5)) & 31 FOR i IN range(32)] AS fives
    FROM hashed
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', five + 1, 1) FOR five IN fives], '') AS payload_digest,
       if(page_id = original_id, 'response', 'revisit') AS record_type, nullif(original_id, page_id) AS refers_to
FROM in_fives
