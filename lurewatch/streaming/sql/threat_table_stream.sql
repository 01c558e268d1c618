SELECT url, checked_at,
       CASE WHEN http_status IS NULL THEN NULL WHEN http_status = 200 AND in_database AND valid THEN true
            ELSE false END AS known_threat
FROM threat_lookups
QUALIFY row_number() OVER (PARTITION BY url ORDER BY checked_at DESC, known_threat DESC NULLS LAST) = 1
