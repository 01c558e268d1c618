SELECT DISTINCT request_id,
       regexp_matches(url, 'login|secure')::INTEGER AS prediction,
       if(prediction = 1, 'Phishing', 'Legitimate') AS prediction_label,
       coalesce(nullif(concat_ws('; ',
           if(url LIKE '%login%', 'Contains suspicious keyword: ''login''', NULL),
           if(url LIKE '%secure%', 'Contains suspicious keyword: ''secure''', NULL),
           if(has_ip = 1, 'Uses IP address instead of domain', NULL),
           if(has_shortener = 1, 'Uses URL shortener service', NULL),
           if(has_https = 0, 'Does not use HTTPS', NULL),
           if(coalesce(cert_age, 365) < 30, 'SSL certificate is very new', NULL)), ''),
           'No suspicious patterns detected') AS reasons,
       known_threat
FROM url_requests JOIN {{features_by_url}} USING (url) LEFT JOIN {{threat_table_stream}} USING (url)
WHERE url <> ''
