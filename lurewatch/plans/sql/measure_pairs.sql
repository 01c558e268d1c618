-- Per pair of measures: the correlation of their present values, of their filled values and of their ranks.
WITH cells AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY filled)
              + (count(*) OVER (PARTITION BY feature, filled) - 1) / 2 AS place
    FROM {{scan_cells}}
)
SELECT a.position AS position_a, b.position AS position_b, a.feature AS feature_a, b.feature AS feature_b,
       count(a.value + b.value) AS n_rows,
       nullif(corr(a.value, b.value), 'NaN') AS of_present,
       nullif(corr(a.filled, b.filled), 'NaN') AS of_filled,
       nullif(corr(a.place, b.place), 'NaN') AS of_ranks
FROM cells a JOIN cells b ON a.scan_id = b.scan_id AND a.position < b.position
GROUP BY ALL
