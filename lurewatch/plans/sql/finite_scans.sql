-- The measures as doubles, null unless finite.
SELECT scan_id, if(isfinite(COLUMNS(* EXCLUDE (scan_id))::DOUBLE), COLUMNS(* EXCLUDE (scan_id))::DOUBLE, NULL)
FROM (SELECT * EXCLUDE (scanned_at, class_label) FROM page_scans)
