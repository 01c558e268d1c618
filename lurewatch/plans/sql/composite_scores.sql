SELECT source, row_id,
       num_dots + num_hyphens + num_underscores + num_slashes + at_symbol AS url_complexity,
       1 + has_ip - has_https + has_port + shortening_service + suspicious_words AS security_risk_score,
       list_avg([age_of_domain, dns_record, web_traffic, page_rank, google_index]) AS domain_trust_score,
       list_avg([external_links, external_resources, submit_to_email, iframe, popup_window]) AS content_risk_score,
       path_length / nullif(url_length + 1, 0) AS path_to_url_ratio,
       query_length / nullif(url_length + 1, 0) AS query_to_url_ratio,
       domain_length / nullif(url_length + 1, 0) AS domain_to_url_ratio
FROM {{consolidate_features}}
