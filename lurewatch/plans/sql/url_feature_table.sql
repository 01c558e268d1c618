SELECT url_id, url, label, f.* EXCLUDE (url)
FROM labelled_urls JOIN {{standardize_labels}} USING (url_id) JOIN {{features_by_url}} f USING (url)
WHERE url <> ''
