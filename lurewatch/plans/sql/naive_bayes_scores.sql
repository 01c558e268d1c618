WITH cells AS (FROM {{scan_cells}}),
overall AS (SELECT feature, var_pop(filled) AS spread FROM cells GROUP BY feature),
classes AS (
    SELECT feature, 2 * label - 1 AS side, count(*) AS n, avg(filled) AS mean,
           var_pop(filled) + 1e-9 * (SELECT max(spread) FROM overall) AS variance
    FROM cells
    GROUP BY feature, label
)
SELECT scan_id, label,
       ln(max(n) FILTER (side = 1) / max(n) FILTER (side = -1))
           + sum(if(spread > 0, -side * (ln(variance) + (filled - mean) ** 2 / variance) / 2, 0)) AS log_odds,
       coalesce((log_odds > 0)::INTEGER, label) AS prediction
FROM cells JOIN overall USING (feature) JOIN classes USING (feature)
GROUP BY scan_id, label
