-- The features of every distinct URL, followed by its ratios and size classes.
SELECT *,
       url_length / (entropy + 1) AS length_entropy_ratio,
       suspicious_words / (url_length + 1) AS suspicious_ratio,
       (num_dots + num_slashes + num_params) / (url_length + 1) AS complexity_score,
       num_digits / (url_length + 1) AS digit_density,
       (num_hyphens + num_underscores + at_symbol_count) / (url_length + 1) AS special_char_density,
       len(list_filter([10, 20, 50], lambda bound: domain_length > bound))::INTEGER AS domain_length_category,
       len(list_filter([30, 75, 150], lambda bound: url_length > bound))::INTEGER AS url_length_category,
       len(list_filter([2, 4, 6], lambda bound: round(entropy, 11) > bound))::INTEGER AS entropy_category
FROM {{features_by_url}}
