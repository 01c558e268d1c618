-- One row per scan and measure. value is null unless it is finite; filled has the median in its place.
WITH lists AS (
    SELECT scan_id, date_trunc('month', scanned_at)::DATE AS month_start,
           (class_label IS NOT DISTINCT FROM 1)::INTEGER AS label,
           [UNPACK(alias(COLUMNS(* EXCLUDE (scan_id, scanned_at, class_label))))] AS names,
           [UNPACK(COLUMNS(* EXCLUDE (scan_id, scanned_at, class_label))::DOUBLE)] AS numbers
    FROM page_scans
), cells AS (
    SELECT scan_id, month_start, label, generate_subscripts(names, 1) AS position, unnest(names) AS feature,
           unnest(list_transform(numbers, lambda x: if(isfinite(x), x, NULL))) AS value
    FROM lists
)
SELECT cells.*, coalesce(value, middle, 0) AS filled
FROM cells JOIN (SELECT feature, median(value) AS middle FROM cells GROUP BY feature) USING (feature)
