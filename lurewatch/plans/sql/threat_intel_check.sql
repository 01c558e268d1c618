SELECT DISTINCT request_id, known_threat, checked_at
FROM url_requests LEFT JOIN {{threat_table_stream}} USING (url)
