WITH cells AS (
    SELECT feature, coalesce(value, 0) AS x FROM {{scan_cells}}
    QUALIFY bool_or(value <> 0) OVER (PARTITION BY scan_id)
), fences AS (
    SELECT feature, count(*) AS n_rows, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
           q1 - 3 * (q3 - q1) AS lower_bound, q3 + 3 * (q3 - q1) AS upper_bound
    FROM cells
    GROUP BY feature
)
SELECT fences.*, count(*) FILTER (x < lower_bound) AS n_below, count(*) FILTER (x > upper_bound) AS n_above
FROM fences JOIN cells USING (feature)
GROUP BY ALL
