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
lb AS (SELECT * FROM (VALUES (3), (5), (7), (9), (11), (14), (16)) t(lookback)), w_launch AS (
  SELECT a.anchor, x.* FROM anchors a JOIN launch_log x
  ON x.day BETWEEN a.anchor - 16 AND a.anchor - 1 WHERE x.user_id IS NOT NULL),
gaps AS (
  SELECT anchor, user_id, day, lag(day) OVER (PARTITION BY anchor, user_id ORDER BY day) AS prev FROM w_launch),
grid AS (SELECT c.anchor, c.user_id, lb.lookback FROM cohort c, lb),
st AS (
  SELECT g.anchor, g.user_id, g.lookback,
    max(x.day - x.prev - 1) FILTER (WHERE x.prev >= g.anchor - g.lookback) AS max,
    min(x.day - x.prev - 1) FILTER (WHERE x.prev >= g.anchor - g.lookback) AS min,
    sum(x.day - x.prev - 1) FILTER (WHERE x.prev >= g.anchor - g.lookback) AS s,
    count(x.prev) FILTER (WHERE x.prev >= g.anchor - g.lookback) AS n_gaps,
    var_samp(x.day - x.prev - 1) FILTER (WHERE x.prev >= g.anchor - g.lookback) AS var,
    count(x.day) AS rows
  FROM grid g LEFT JOIN gaps x
    ON x.anchor = g.anchor AND x.user_id = g.user_id AND x.day >= g.anchor - g.lookback
  GROUP BY ALL)
SELECT anchor, user_id, CAST(lookback AS INTEGER) AS lookback, CAST(max AS INTEGER) AS max, CAST(min AS INTEGER) AS min,
  CASE WHEN rows = 0 THEN NULL ELSE coalesce(s, 0) / rows END AS avg,
  CASE WHEN n_gaps = 0 THEN NULL ELSE s / n_gaps END AS mean,
  var, CAST(rows AS BIGINT) AS rows
FROM st
