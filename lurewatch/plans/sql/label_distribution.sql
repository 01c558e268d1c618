WITH labelled AS (
    SELECT 'page_scans' AS name, (class_label IS NOT DISTINCT FROM 1)::INTEGER AS label FROM page_scans
    UNION ALL SELECT 'site_checks', (result IS NOT DISTINCT FROM 1)::INTEGER FROM site_checks
    UNION ALL SELECT 'reported_urls', 1 FROM reported_urls WHERE url <> ''
    UNION ALL SELECT 'labelled_urls', label FROM labelled_urls JOIN {{standardize_labels}} USING (url_id)
              WHERE url <> ''
)
SELECT coalesce(name, 'all') AS source, label, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY name) AS share
FROM labelled
GROUP BY GROUPING SETS ((name, label), (label))
