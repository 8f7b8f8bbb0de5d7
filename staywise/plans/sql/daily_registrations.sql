SELECT register_day, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM register_log WHERE register_day IS NOT NULL GROUP BY register_day
