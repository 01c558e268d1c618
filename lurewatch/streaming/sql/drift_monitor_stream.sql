SELECT month_start, feature, n_values, kl, psi, drifted FROM {{monthly_drift}}
