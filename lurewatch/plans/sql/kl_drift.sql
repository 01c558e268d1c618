SELECT month_start, feature, kl, kl_shared FROM {{monthly_drift}}
