SELECT feature, coalesce(nullif(corr(filled, label), 'NaN'), 0) AS correlation FROM {{scan_cells}} GROUP BY feature
