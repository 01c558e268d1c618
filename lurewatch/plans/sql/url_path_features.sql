SELECT url_id, path_length, query_length, num_params, path_depth, has_extension, suspicious_extension,
       suspicious_words
FROM labelled_urls l JOIN {{features_by_url}} f ON coalesce(l.url, '') = f.url
