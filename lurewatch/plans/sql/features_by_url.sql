-- The 29 features of every distinct URL.
SELECT url,
       length(text)::INTEGER AS url_length,
       length(domain)::INTEGER AS domain_length,
       length(path)::INTEGER AS path_length,
       length(query)::INTEGER AS query_length,
       len(regexp_extract_all(text, '\.'))::INTEGER AS num_dots,
       len(regexp_extract_all(text, '-'))::INTEGER AS num_hyphens,
       len(regexp_extract_all(text, '_'))::INTEGER AS num_underscores,
       len(regexp_extract_all(text, '/'))::INTEGER AS num_slashes,
       if(query = '', 0, len(string_split(query, '&')))::INTEGER AS num_params,
       len(regexp_extract_all(text, '\p{Nd}'))::INTEGER AS num_digits,
       (scheme = 'https')::INTEGER AS has_https,
       regexp_full_match(domain, '\p{Nd}{1,3}(\.\p{Nd}{1,3}){3}')::INTEGER AS has_ip,
       (domain LIKE '%:%' AND domain NOT LIKE '[%')::INTEGER AS has_port,
       greatest(len(string_split(domain, '.')) - 2, 0)::INTEGER AS subdomain_count,
       regexp_matches(domain, '\p{Nd}')::INTEGER AS domain_has_digits,
       len(list_filter(
           ['secure', 'account', 'update', 'confirm', 'login', 'signin', 'banking', 'paypal', 'ebay', 'amazon',
            'microsoft', 'apple', 'verify', 'suspended', 'limited', 'security', 'notification', 'urgent',
            'immediate', 'expires', 'click', 'winner', 'prize'],
           lambda word: contains(lower(text), word)))::INTEGER AS suspicious_words,
       regexp_matches(domain, '\.(tk|ml|ga|cf|online|click|download)$')::INTEGER AS suspicious_tld,
       if(parsed, list_entropy(regexp_extract_all(text, '(?s).')), 0) AS entropy,
       if(parsed, num_digits / url_length, 0) AS digit_ratio,
       if(parsed, len(regexp_extract_all(text, '[^\pL\pN./_-]')) / url_length, 0) AS special_char_ratio,
       if(parsed, len(regexp_extract_all(text, '[aeiouAEIOU]')) / url_length, 0) AS vowel_ratio,
       contains(lower(text), 'www.')::INTEGER AS has_www,
       regexp_matches(domain, 'bit\.ly|tinyurl\.com|t\.co|goo\.gl|ow\.ly|short\.link')::INTEGER AS has_shortener,
       if(parsed, len(regexp_extract_all(text, '//')) - 1, 0)::INTEGER AS double_slash_count,
       len(regexp_extract_all(text, '@'))::INTEGER AS at_symbol_count,
       len(regexp_extract_all(text, '%'))::INTEGER AS percent_encoding,
       len(regexp_extract_all(path, '[^/]+'))::INTEGER AS path_depth,
       regexp_matches(path, '\.[^/]*$')::INTEGER AS has_extension,
       regexp_matches(lower(path), '\.(exe|zip|rar|bat|cmd|scr|jar)$')::INTEGER AS suspicious_extension
FROM {{split_urls}}
