SELECT 'detections' AS section, step::INTEGER AS position,
       (DATE '2025-06-23' + step::INTEGER)::VARCHAR AS item, count(line_no) AS detections
FROM range(1, 8) days(step)
LEFT JOIN {{dated_feedback}} ON log_day = DATE '2025-06-23' + step::INTEGER AND prediction = '1'
GROUP BY step
UNION ALL
SELECT 'recent', (row_number() OVER (ORDER BY line_no))::INTEGER, concat(url, ': ', verdict), NULL
FROM (FROM feedback_log ORDER BY line_no DESC LIMIT 3) JOIN {{feedback_verdicts}} USING (line_no)
