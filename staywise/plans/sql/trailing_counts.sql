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
rows_ AS (
  SELECT 'launch' AS log, user_id, day FROM launch_log
  UNION ALL SELECT 'create', user_id, day FROM create_log
  UNION ALL SELECT 'act', user_id, day FROM activity_log),
logs AS (SELECT * FROM (VALUES ('launch'), ('create'), ('act')) t(log)),
grid AS (SELECT c.anchor, c.user_id, logs.log, lb.lookback FROM cohort c, logs, lb),
cnt AS (
  SELECT g.anchor, g.user_id, g.log, g.lookback, count(r.day) AS rows
  FROM grid g LEFT JOIN rows_ r
    ON r.user_id = g.user_id AND r.log = g.log AND r.day BETWEEN g.anchor - g.lookback AND g.anchor - 1
  GROUP BY ALL)
SELECT anchor, user_id, log, CAST(lookback AS INTEGER) AS lookback, CAST(rows AS BIGINT) AS rows FROM cnt
