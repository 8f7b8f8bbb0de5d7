SELECT user_id, day, CAST(count(*) AS BIGINT) AS n FROM activity_log
WHERE user_id IS NOT NULL AND day IS NOT NULL GROUP BY user_id, day
