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
lb AS (SELECT * FROM (VALUES (1), (2), (3), (5), (7), (9), (11), (14), (16)) t(lookback)),
targets AS (SELECT * FROM (VALUES ('author'), ('video')) t(target)),
grid AS (SELECT c.anchor, c.user_id, t.target, lb.lookback FROM cohort c, targets t, lb),
groups_ AS (
  SELECT 'author' AS target, user_id, day, author_id AS v, count(*) AS c FROM activity_log
  WHERE author_id IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'video', user_id, day, video_id, count(*) FROM activity_log WHERE video_id IS NOT NULL GROUP BY ALL)
SELECT g.anchor, g.user_id, g.target, CAST(g.lookback AS INTEGER) AS lookback,
  CAST(max(x.c) AS BIGINT) AS max, avg(x.c) AS mean, var_samp(x.c) AS var
FROM grid g LEFT JOIN groups_ x
  ON x.user_id = g.user_id AND x.target = g.target AND x.day BETWEEN g.anchor - g.lookback AND g.anchor - 1
GROUP BY ALL
