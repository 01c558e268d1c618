SELECT month_start, feature, n_bins, psi FROM {{monthly_drift}}
