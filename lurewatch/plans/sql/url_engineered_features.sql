SELECT DISTINCT request_id, length_entropy_ratio, suspicious_ratio, complexity_score, digit_density,
       special_char_density, domain_length_category, url_length_category, entropy_category
FROM url_requests r JOIN {{engineered_by_url}} f ON coalesce(r.url, '') = f.url
