SELECT feature_a, feature_b,
       (row_number() OVER (ORDER BY round(abs(of_filled), 9) DESC, position_a, position_b))::INTEGER AS pair_rank,
       abs(of_filled) AS abs_correlation
FROM {{measure_pairs}}
WHERE of_filled IS NOT NULL
QUALIFY pair_rank <= 15
