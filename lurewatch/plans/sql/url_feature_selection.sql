WITH features AS (FROM {{engineered_by_url}}),
cells AS (
    SELECT url_id, label, generate_subscripts(names, 1)::INTEGER AS position, unnest(names) AS feature,
           unnest(numbers) AS value
    FROM labelled_urls JOIN {{standardize_labels}} USING (url_id)
    JOIN (SELECT url, [UNPACK(alias(COLUMNS(* EXCLUDE (url))))] AS names,
                 [UNPACK(COLUMNS(* EXCLUDE (url))::DOUBLE)] AS numbers FROM features) USING (url)
    WHERE url <> ''
), pairs AS (
    SELECT b.feature, abs(corr(a.value, b.value)) AS strength
    FROM cells a JOIN cells b ON a.url_id = b.url_id AND a.position < b.position
    GROUP BY a.feature, b.feature
)
SELECT feature, position,
       (SELECT max(strength) FROM pairs p WHERE p.feature = c.feature AND isfinite(strength)) AS max_earlier,
       NOT EXISTS (FROM pairs p WHERE p.feature = c.feature AND isfinite(strength) AND strength > 0.8) AS kept,
       if(isfinite(corr(value, label)), corr(value, label), 0) AS label_correlation
FROM cells c
GROUP BY feature, position
