SELECT url_id, url_length, num_dots, num_hyphens, num_underscores, num_slashes, at_symbol_count, percent_encoding,
       num_digits, double_slash_count, has_www, entropy, digit_ratio, vowel_ratio, special_char_ratio
FROM labelled_urls l JOIN {{features_by_url}} f ON coalesce(l.url, '') = f.url
