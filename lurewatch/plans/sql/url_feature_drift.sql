WITH cells AS (
    UNPIVOT (SELECT url, round(COLUMNS(* EXCLUDE (url))::DOUBLE, 9) FROM {{features_by_url}} WHERE url <> '')
    ON COLUMNS(* EXCLUDE (url)) INTO NAME feature VALUE value
), samples AS (
    FROM (SELECT feature, list_sort(list(value)) AS old FROM labelled_urls JOIN cells USING (url) GROUP BY ALL)
    JOIN (SELECT date_trunc('month', requested_at)::DATE AS month_start, feature, list_sort(list(value)) AS new
          FROM (SELECT DISTINCT * FROM url_requests) JOIN cells USING (url) GROUP BY ALL) USING (feature)
)
SELECT month_start, feature, n_values, psi, psi > 0.1 AS drifted FROM {{drift_of_samples}}
