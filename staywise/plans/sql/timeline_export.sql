SELECT * FROM activity_log ORDER BY user_id, day
