SELECT url_id, parsed, scheme, domain, path, query
FROM labelled_urls l JOIN {{split_urls}} s ON coalesce(l.url, '') = s.url
