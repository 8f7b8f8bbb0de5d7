SELECT DISTINCT user_id FROM (
  SELECT user_id FROM activity_log WHERE day BETWEEN 24 AND 30
  UNION ALL SELECT user_id FROM create_log WHERE day BETWEEN 15 AND 30) WHERE user_id IS NOT NULL
