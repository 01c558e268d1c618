WITH scans AS (
    SELECT 'page_scans' AS source, scan_id AS row_id, (class_label IS NOT DISTINCT FROM 1)::INTEGER AS label,
           urllength AS url_length, hostnamelength AS domain_length, pathlength AS path_length,
           querylength AS query_length, numdots AS num_dots, subdomainlevel AS subdomain_level,
           greatest(numdash, numdashinhostname) AS num_hyphens, numunderscore AS num_underscores,
           pathlevel AS num_slashes, atsymbol AS at_symbol, tildesymbol AS tilde_symbol, numpercent AS num_percent,
           numampersand AS num_ampersand, numhash AS num_hash, doubleslashinpath AS double_slash,
           1 - nohttps AS has_https, ipaddress AS has_ip, 0 AS has_port, 0 AS ssl_state,
           numsensitivewords AS suspicious_words, numnumericchars AS numeric_chars, randomstring AS random_string,
           embeddedbrandname AS embedded_brand, pctexthyperlinks AS external_links,
           if(pctextresourceurls <> 0, pctextresourceurls, pctextresourceurlsrt) AS external_resources,
           extfavicon AS external_favicon, insecureforms AS insecure_forms,
           CASE WHEN relativeformaction <> 0 THEN relativeformaction WHEN extformaction <> 0 THEN extformaction
                WHEN abnormalformaction <> 0 THEN abnormalformaction ELSE abnormalextformactionr END AS form_action,
           submitinfotoemail AS submit_to_email, iframeorframe AS iframe, popupwindow AS popup_window,
           rightclickdisabled AS right_click_disabled, missingtitle AS missing_title,
           0 AS domain_registration_length, 0 AS age_of_domain, 0 AS dns_record, 0 AS web_traffic, 0 AS page_rank,
           0 AS google_index, 0 AS links_pointing, 0 AS shortening_service, 0 AS prefix_suffix, 0 AS abnormal_url,
           0 AS redirect, 0 AS on_mouseover, 0 AS statistical_report, numquerycomponents AS num_query_components
    FROM (SELECT coalesce(COLUMNS(*), 0) FROM {{finite_scans}})
    JOIN (SELECT scan_id, class_label FROM page_scans) USING (scan_id)
), sites AS (
    SELECT 'site_checks' AS source, check_id AS row_id, (result = 1)::INTEGER AS label,
           (having_ip_address = 1)::INTEGER AS has_ip, (having_at_symbol = 1)::INTEGER AS at_symbol,
           (having_sub_domain = 1)::INTEGER AS subdomain_level, double_slash_redirecting AS double_slash,
           prefix_suffix, sslfinal_state AS ssl_state, domain_registration_length, favicon AS external_favicon,
           (port <> 0)::INTEGER AS has_port, https_token AS has_https, request_url, url_of_anchor, links_in_tags, sfh,
           submitting_to_email AS submit_to_email, abnormal_url, redirect, on_mouseover,
           rightclick AS right_click_disabled, popupwindow AS popup_window, iframe, age_of_domain,
           dnsrecord AS dns_record, web_traffic, page_rank, google_index, links_pointing_to_page AS links_pointing,
           statistical_report, shortining_service AS shortening_service
    FROM (SELECT coalesce(COLUMNS(*), 0) FROM site_checks)
), reports AS (
    SELECT 'reported_urls' AS source, phish_id AS row_id, 1 AS label, url_length, domain_length, path_length,
           query_length, num_dots, subdomain_count AS subdomain_level, num_hyphens, num_underscores, num_slashes,
           has_https, has_ip, has_port, suspicious_words, num_params AS num_query_components, entropy, digit_ratio,
           special_char_ratio, length_entropy_ratio, suspicious_ratio, complexity_score
    FROM reported_urls JOIN {{engineered_by_url}} USING (url)
    WHERE url <> ''
)
SELECT source, row_id, label, coalesce(COLUMNS(* EXCLUDE (source, row_id, label)), 0)::DOUBLE
FROM (FROM scans UNION ALL BY NAME FROM sites UNION ALL BY NAME FROM reports)
