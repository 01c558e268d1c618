WITH ranges AS (
    SELECT feature, list(value) AS found, min(value) - if(min(value) = max(value), 0.5, 0) AS lo,
           max(value) + if(min(value) = max(value), 0.5, 0) AS hi
    FROM {{scan_cells}}
    WHERE value IS NOT NULL AND month_start < DATE '2025-03-01'
    GROUP BY feature
), bins AS (
    SELECT feature, found, bin, lo + bin * ((hi - lo) / 20) AS lower_edge,
           if(bin = 19, hi, lo + (bin + 1) * ((hi - lo) / 20)) AS upper_edge
    FROM (SELECT *, unnest(range(20))::INTEGER AS bin FROM ranges)
)
SELECT feature, bin, lower_edge, upper_edge,
       len(list_filter(found, lambda x: x >= lower_edge AND (bin = 19 OR x < upper_edge))) AS n_values,
       n_values / len(found) AS share
FROM bins
