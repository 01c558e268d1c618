SELECT scan_id, coalesce(COLUMNS(* EXCLUDE (scan_id)), median(COLUMNS(* EXCLUDE (scan_id))) OVER ())
FROM {{finite_scans}}
