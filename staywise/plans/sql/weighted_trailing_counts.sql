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
grid AS (SELECT c.anchor, c.user_id, lb.lookback FROM cohort c, lb),
wl AS (
  SELECT g.anchor, g.user_id, g.lookback, coalesce(sum(l.day - g.anchor + 17), 0) AS w
  FROM grid g LEFT JOIN launch_log l ON l.user_id = g.user_id AND l.day BETWEEN g.anchor - g.lookback AND g.anchor - 1
  GROUP BY ALL),
wc AS (
  SELECT g.anchor, g.user_id, g.lookback, coalesce(sum(l.day - g.anchor + 17), 0) AS w
  FROM grid g LEFT JOIN create_log l ON l.user_id = g.user_id AND l.day BETWEEN g.anchor - g.lookback AND g.anchor - 1
  GROUP BY ALL)
SELECT wl.anchor, wl.user_id, CAST(wl.lookback AS INTEGER) AS lookback,
  CAST(wl.w AS BIGINT) AS wlaunch, CAST(wc.w AS BIGINT) AS wcreate
FROM wl JOIN wc USING (anchor, user_id, lookback)
