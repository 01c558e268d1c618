SELECT feature_a, feature_b, n_rows, of_present AS correlation FROM {{measure_pairs}}
