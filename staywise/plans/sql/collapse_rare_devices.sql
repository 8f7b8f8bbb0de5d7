WITH c AS (SELECT device_type, count(*) AS k FROM register_log WHERE device_type IS NOT NULL GROUP BY ALL)
SELECT r.user_id, r.register_day, r.register_type,
  CAST(CASE WHEN c.k = 1 THEN -1 ELSE r.device_type END AS INTEGER) AS device_type
FROM register_log r LEFT JOIN c USING (device_type)
