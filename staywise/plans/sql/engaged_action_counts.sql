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
grid AS (SELECT c.anchor, c.user_id, lb.lookback FROM cohort c, lb)
SELECT g.anchor, g.user_id, CAST(g.lookback AS INTEGER) AS lookback,
  CAST(count(a.user_id) FILTER (WHERE a.action_type >= 1) AS BIGINT) AS engaged,
  CASE WHEN count(a.user_id) = 0 THEN NULL
       ELSE count(a.user_id) FILTER (WHERE a.action_type >= 1) / count(a.user_id) END AS share
FROM grid g LEFT JOIN activity_log a
  ON a.user_id = g.user_id AND a.day BETWEEN g.anchor - g.lookback AND g.anchor - 1
GROUP BY ALL
