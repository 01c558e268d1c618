SELECT scan_id,
       urllength / (hostnamelength + 1e-8) AS urllength_hostnamelength_ratio,
       urllength - hostnamelength AS urllength_hostnamelength_diff,
       hostnamelength / (pathlength + 1e-8) AS hostnamelength_pathlength_ratio,
       hostnamelength - pathlength AS hostnamelength_pathlength_diff,
       pathlength / (querylength + 1e-8) AS pathlength_querylength_ratio,
       pathlength - querylength AS pathlength_querylength_diff
FROM (SELECT coalesce(COLUMNS(*), 0) FROM {{impute_median}})
