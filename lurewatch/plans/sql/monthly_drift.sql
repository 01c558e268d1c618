-- All drift figures of each month from March 2025 against the scans before it.
WITH cells AS (FROM {{scan_cells}} WHERE value IS NOT NULL),
samples AS (
    FROM (SELECT feature, list_sort(list(value)) AS old FROM cells WHERE month_start < DATE '2025-03-01' GROUP BY ALL)
    JOIN (SELECT month_start, feature, list_sort(list(value)) AS new FROM cells
          WHERE month_start >= DATE '2025-03-01' GROUP BY ALL) USING (feature)
)
SELECT *, kl > 0.1 OR psi > 0.1 AS drifted FROM {{drift_of_samples}}
