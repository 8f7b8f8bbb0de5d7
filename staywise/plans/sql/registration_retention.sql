WITH first AS (SELECT user_id, min(register_day) AS register_day FROM register_log GROUP BY user_id),
sizes AS (SELECT register_day, count(*) AS users FROM first GROUP BY register_day)
SELECT s.register_day, CAST(k AS INTEGER) AS day_offset, users, count(DISTINCT l.user_id) AS returned, count(DISTINCT l.user_id) / users AS rate
FROM sizes s CROSS JOIN range(0, 31) t(k)
LEFT JOIN (first f JOIN launch_log l ON l.user_id = f.user_id) ON f.register_day = s.register_day AND l.day = s.register_day + k
WHERE k <= 30 - s.register_day GROUP BY s.register_day, k, users
