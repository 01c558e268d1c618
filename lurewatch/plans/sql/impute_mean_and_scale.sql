WITH centered AS (
    SELECT scan_id, coalesce(COLUMNS(* EXCLUDE (scan_id)) - avg(COLUMNS(* EXCLUDE (scan_id))) OVER (), 0)
    FROM {{finite_scans}}
)
SELECT scan_id, coalesce(COLUMNS(* EXCLUDE (scan_id)) / nullif(stddev_pop(COLUMNS(* EXCLUDE (scan_id))) OVER (), 0), 0)
FROM centered
