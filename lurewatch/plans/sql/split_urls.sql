-- The parts of every distinct URL in any table; a null URL is listed as the empty one.
WITH urls AS (
    SELECT url FROM labelled_urls UNION SELECT url FROM url_requests UNION SELECT url FROM reported_urls UNION SELECT ''
), matched AS (
    SELECT url,
           regexp_replace(url, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS text,
           regexp_extract(regexp_replace(text, '[\t\r\n]', '', 'g'),
                          '^(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?',
                          ['scheme', 'domain', 'path', 'query']) AS part,
           text <> '' AND contains(part['domain'], '[') = contains(part['domain'], ']') AS parsed
    FROM urls
    WHERE url IS NOT NULL
)
SELECT url, parsed,
       if(parsed, text, '') AS text,
       if(parsed, lower(part.scheme), '') AS scheme,
       if(parsed, lower(part.domain), '') AS domain,
       CASE WHEN NOT parsed THEN ''
            WHEN lower(part.scheme) IN ('', 'http', 'https', 'shttp', 'ftp', 'sftp', 'hdl', 'prospero', 'imap',
                                        'rtsp', 'rtsps', 'rtspu', 'sip', 'sips', 'mms', 'tel')
            THEN regexp_replace(part.path, ';[^/]*$', '')
            ELSE part.path END AS path,
       if(parsed, part.query, '') AS query
FROM matched
