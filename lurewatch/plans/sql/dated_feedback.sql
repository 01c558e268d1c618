-- The feedback lines that start with a real date.
SELECT *, try_cast(logged_at[:10] AS DATE) AS log_day
FROM feedback_log
WHERE strftime(log_day, '%Y-%m-%d') = logged_at[:10] AND year(log_day) > 0
