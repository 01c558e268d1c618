SELECT month_start, feature, kl, psi, drifted,
       drifted AND month_start = (SELECT date_trunc('month', max(scanned_at)) FROM page_scans) AS alert
FROM {{monthly_drift}}
