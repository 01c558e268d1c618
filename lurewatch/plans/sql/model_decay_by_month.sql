WITH cells AS (
    SELECT scan_id, month_start, label, feature,
           coalesce(value, median(value) FILTER (month_start < DATE '2025-03-01') OVER (PARTITION BY feature), 0) AS x
    FROM {{scan_cells}}
), baseline AS (FROM cells WHERE month_start < DATE '2025-03-01'),
overall AS (SELECT feature, var_pop(x) AS spread FROM baseline GROUP BY feature),
classes AS (
    SELECT feature, label AS candidate, count(*) AS n, avg(x) AS mean,
           var_pop(x) + 1e-9 * (SELECT max(spread) FROM overall) AS variance
    FROM baseline
    GROUP BY feature, label
), predicted AS (
    SELECT month_start, label, candidate AS prediction,
           ln(max(n)) - sum(if(spread > 0, ln(variance) + (x - mean) ** 2 / variance, 0)) / 2 AS fit
    FROM cells JOIN overall USING (feature) JOIN classes USING (feature)
    WHERE month_start >= DATE '2025-03-01'
    GROUP BY scan_id, month_start, label, candidate
    QUALIFY row_number() OVER (PARTITION BY scan_id ORDER BY fit DESC, candidate) = 1
)
SELECT month_start,
       count(*) FILTER (prediction = 1 AND label = 1) AS tp, count(*) FILTER (prediction = 1 AND label = 0) AS fp,
       count(*) FILTER (prediction = 0 AND label = 0) AS tn, count(*) FILTER (prediction = 0 AND label = 1) AS fn,
       (tp + tn) / count(*) AS accuracy, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM predicted
GROUP BY month_start
