WITH typed AS (
    SELECT line_no, logged_at, url,
           if(regexp_full_match(prediction, '-?[0-9]{1,9}'), try_cast(prediction AS INTEGER), NULL) AS prediction,
           if(regexp_full_match(user_label, '-?[0-9]{1,9}'), try_cast(user_label AS INTEGER), NULL) AS user_label
    FROM feedback_log
)
SELECT *, coalesce(url, '') <> '' AND prediction IS NOT NULL AND user_label IS NOT NULL AS accepted,
       CASE WHEN coalesce(url, '') = '' THEN 'url' WHEN prediction IS NULL THEN 'prediction'
            WHEN user_label IS NULL THEN 'user_label' END AS reject_reason
FROM typed
