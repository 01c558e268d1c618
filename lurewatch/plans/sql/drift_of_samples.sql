-- Drift figures for a relation "samples" of month_start, feature and two sorted lists of values, old and new.
WITH edged AS (
    SELECT *, list_sort(list_distinct(list_transform(range(11), lambda k:
               old[(len(old) - 1) * k // 10 + 1] + ((len(old) - 1) * k % 10)
               * (old[((len(old) - 1) * k + 9) // 10 + 1] - old[(len(old) - 1) * k // 10 + 1]) / 10))) AS edges
    FROM samples
), psi_bins AS (
    SELECT month_start, feature,
           list_transform([old, new], lambda side: coalesce(nullif(len(list_filter(side, lambda x:
               x >= edges[i] AND if(i >= len(edges) - 1, x <= edges[-1], x < edges[i + 1]))), 0) / len(side), 1e-8))
               AS share
    FROM (SELECT *, unnest(range(1, greatest(len(edges), 2))) AS i FROM edged)
), histograms AS (
    SELECT month_start, feature, list_transform(
               [[old, old], [new, new], [old, old || new], [new, old || new]],
               lambda pair: {side: pair[1],
                             lo: list_min(pair[2]) - if(list_min(pair[2]) = list_max(pair[2]), 0.5, 0),
                             hi: list_max(pair[2]) + if(list_min(pair[2]) = list_max(pair[2]), 0.5, 0)}) AS ranged,
           unnest(range(20)) AS i
    FROM samples
), kl_bins AS (
    SELECT month_start, feature, list_transform(ranged, lambda r: (len(list_filter(r.side, lambda x:
               x >= r.lo + i * ((r.hi - r.lo) / 20) AND (i = 19 OR x < r.lo + (i + 1) * ((r.hi - r.lo) / 20))))
               / len(r.side) + 1e-8) / (1 + 20e-8)) AS share
    FROM histograms
)
FROM (SELECT month_start, feature, len(new) AS n_values FROM samples)
NATURAL JOIN (SELECT month_start, feature, sum(share[1] * ln(share[1] / share[2])) AS kl,
                     sum(share[3] * ln(share[3] / share[4])) AS kl_shared FROM kl_bins GROUP BY ALL)
NATURAL JOIN (SELECT month_start, feature, count(*)::INTEGER AS n_bins,
                     sum((share[2] - share[1]) * ln(share[2] / share[1])) AS psi FROM psi_bins GROUP BY ALL)
