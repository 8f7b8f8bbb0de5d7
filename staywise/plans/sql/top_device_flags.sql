WITH c AS (SELECT device_type, count(*) AS k FROM register_log WHERE device_type IS NOT NULL GROUP BY ALL),
top AS (SELECT device_type, row_number() OVER (ORDER BY k DESC, device_type) AS i FROM c QUALIFY i <= 10)
SELECT r.user_id, r.device_type,
  CAST(CASE WHEN t.i = 1 THEN 1 ELSE 0 END AS INTEGER) AS flag_1,
  CAST(CASE WHEN t.i = 2 THEN 1 ELSE 0 END AS INTEGER) AS flag_2,
  CAST(CASE WHEN t.i = 3 THEN 1 ELSE 0 END AS INTEGER) AS flag_3,
  CAST(CASE WHEN t.i = 4 THEN 1 ELSE 0 END AS INTEGER) AS flag_4,
  CAST(CASE WHEN t.i = 5 THEN 1 ELSE 0 END AS INTEGER) AS flag_5,
  CAST(CASE WHEN t.i = 6 THEN 1 ELSE 0 END AS INTEGER) AS flag_6,
  CAST(CASE WHEN t.i = 7 THEN 1 ELSE 0 END AS INTEGER) AS flag_7,
  CAST(CASE WHEN t.i = 8 THEN 1 ELSE 0 END AS INTEGER) AS flag_8,
  CAST(CASE WHEN t.i = 9 THEN 1 ELSE 0 END AS INTEGER) AS flag_9,
  CAST(CASE WHEN t.i = 10 THEN 1 ELSE 0 END AS INTEGER) AS flag_10
FROM register_log r LEFT JOIN top t USING (device_type)
