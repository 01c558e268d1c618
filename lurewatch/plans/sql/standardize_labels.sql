SELECT url_id,
       coalesce(category IN ('phishing', 'bad', 'malicious', 'unsafe', 'spam', 'yes', 'True', '1'), false)::INTEGER
           AS label,
       label = 1 OR coalesce(category IN ('legitimate', 'good', 'benign', 'safe', 'ham', 'no', 'False', '0', '-1'),
                             false) AS recognized
FROM labelled_urls
