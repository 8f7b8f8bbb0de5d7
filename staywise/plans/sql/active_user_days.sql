SELECT DISTINCT user_id, day FROM activity_log WHERE user_id IS NOT NULL AND day IS NOT NULL
