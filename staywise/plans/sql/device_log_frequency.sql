WITH c AS (SELECT device_type, count(*) AS k FROM register_log WHERE device_type IS NOT NULL GROUP BY ALL)
SELECT r.user_id, r.device_type, CASE WHEN r.device_type IS NULL THEN NULL ELSE ln(1 + c.k) END AS freq_log
FROM register_log r LEFT JOIN c USING (device_type)
