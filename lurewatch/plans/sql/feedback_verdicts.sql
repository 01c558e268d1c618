SELECT line_no,
       CASE WHEN coalesce(prediction, '') = coalesce(user_label, '')
            THEN if(prediction = '1', 'True Positive', 'True Negative')
            WHEN prediction = '1' AND user_label = '0' THEN 'False Positive (user reported legitimate)'
            WHEN prediction = '0' AND user_label = '1' THEN 'False Negative (user reported phishing)'
            ELSE 'Feedback' END AS verdict
FROM feedback_log
