-- One row per site and check.
SELECT check_id, generate_subscripts(names, 1) AS position, unnest(names) AS feature, unnest(numbers) AS value
FROM (SELECT check_id, [UNPACK(alias(COLUMNS(* EXCLUDE (check_id, result))))] AS names,
             [UNPACK(COLUMNS(* EXCLUDE (check_id, result))::DOUBLE)] AS numbers
      FROM site_checks)
