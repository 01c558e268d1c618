SELECT phish_id,
       dense_rank() OVER (ORDER BY coalesce(verified, 'nan')) - 1 AS verified_code,
       dense_rank() OVER (ORDER BY coalesce(target, 'nan')) - 1 AS target_code,
       dense_rank() OVER (ORDER BY coalesce(url, 'nan')) - 1 AS url_code
FROM reported_urls
