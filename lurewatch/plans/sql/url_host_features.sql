SELECT url_id, domain_length, has_https, has_ip, has_port, subdomain_count, domain_has_digits, suspicious_tld,
       has_shortener
FROM labelled_urls l JOIN {{features_by_url}} f ON coalesce(l.url, '') = f.url
