WITH anchors AS (SELECT * FROM (VALUES (17), (24), (31)) t(anchor)),
seen AS (
  SELECT user_id, register_day AS day FROM register_log
  UNION ALL SELECT user_id, day FROM launch_log
  UNION ALL SELECT user_id, day FROM create_log
  UNION ALL SELECT user_id, day FROM activity_log),
cohort AS (
  SELECT DISTINCT a.anchor, s.user_id FROM anchors a
  JOIN seen s ON s.day BETWEEN a.anchor - 16 AND a.anchor - 1
  WHERE s.user_id IS NOT NULL),
lb AS (SELECT * FROM (VALUES (3), (5), (7), (9), (11), (14), (16)) t(lookback)),
daily AS (SELECT user_id, day, count(*) AS n FROM activity_log GROUP BY ALL),
grid AS (SELECT c.anchor, c.user_id, lb.lookback FROM cohort c, lb)
SELECT g.anchor, g.user_id, CAST(g.lookback AS INTEGER) AS lookback,
  CAST(max(d.n) AS BIGINT) AS max, CAST(min(d.n) AS BIGINT) AS min,
  avg(d.n) AS mean, median(d.n) AS median, var_samp(d.n) AS var,
  CAST(count(d.n) AS BIGINT) AS active_days
FROM grid g LEFT JOIN daily d
  ON d.user_id = g.user_id AND d.day BETWEEN g.anchor - g.lookback AND g.anchor - 1
GROUP BY ALL
