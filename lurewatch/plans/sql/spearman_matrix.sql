SELECT feature_a, feature_b, of_ranks AS correlation FROM {{measure_pairs}}
