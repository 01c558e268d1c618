SELECT DISTINCT v.*, f.* EXCLUDE (url)
FROM {{score_url_requests}} v JOIN url_requests USING (request_id) JOIN {{features_by_url}} f USING (url)
