WITH cells AS (
    SELECT *, coalesce(value, median(value) OVER (PARTITION BY feature), 0) AS filled FROM {{check_cells}}
), pairs AS (
    SELECT a.feature, b.feature AS other, b.position, abs(nullif(corr(a.filled, b.filled), 'NaN')) AS weight
    FROM cells a JOIN cells b ON a.check_id = b.check_id AND a.position <> b.position
    GROUP BY ALL
)
SELECT feature,
       (count(*) FILTER (weight > 0.7))::INTEGER AS degree,
       coalesce(sum(weight) FILTER (weight > 0.7), 0) AS strength,
       coalesce(string_agg(other, ',' ORDER BY position) FILTER (weight > 0.7), '') AS neighbours,
       1 - avg(weight) AS penalty
FROM pairs
GROUP BY feature
