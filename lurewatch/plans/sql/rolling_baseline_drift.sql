WITH cells AS (FROM {{scan_cells}} WHERE month_start IS NOT NULL),
months AS (
    SELECT month_start, lag(month_start) OVER (ORDER BY month_start) AS baseline_month FROM cells GROUP BY month_start
), lists AS (
    SELECT month_start, feature, list_sort(list(value)) AS new FROM cells WHERE value IS NOT NULL GROUP BY ALL
), samples AS (
    FROM months NATURAL JOIN lists NATURAL JOIN (SELECT month_start AS baseline_month, feature, new AS old FROM lists)
)
SELECT month_start, feature, baseline_month, kl, psi, kl > 0.1 OR psi > 0.1 AS drifted
FROM {{drift_of_samples}} JOIN months USING (month_start)
