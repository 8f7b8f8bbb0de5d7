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
w_launch AS (
  SELECT a.anchor, x.* FROM anchors a JOIN launch_log x
  ON x.day BETWEEN a.anchor - 16 AND a.anchor - 1 WHERE x.user_id IS NOT NULL), w_create AS (
  SELECT a.anchor, x.* FROM anchors a JOIN create_log x
  ON x.day BETWEEN a.anchor - 16 AND a.anchor - 1 WHERE x.user_id IS NOT NULL), w_act AS (
  SELECT a.anchor, x.* FROM anchors a JOIN activity_log x
  ON x.day BETWEEN a.anchor - 16 AND a.anchor - 1 WHERE x.user_id IS NOT NULL),
l AS (SELECT anchor, user_id, max(day) AS d FROM w_launch GROUP BY ALL),
cr AS (SELECT anchor, user_id, max(day) AS d FROM w_create GROUP BY ALL),
ac AS (SELECT anchor, user_id, max(day) AS d FROM w_act GROUP BY ALL)
SELECT c.anchor, c.user_id,
  CAST(l.d AS INTEGER) AS last_launch_day, CAST(c.anchor - l.d AS INTEGER) AS launch_distance,
  CAST(cr.d AS INTEGER) AS last_create_day, CAST(c.anchor - cr.d AS INTEGER) AS create_distance,
  CAST(ac.d AS INTEGER) AS last_act_day, CAST(c.anchor - ac.d AS INTEGER) AS act_distance
FROM cohort c
LEFT JOIN l USING (anchor, user_id) LEFT JOIN cr USING (anchor, user_id) LEFT JOIN ac USING (anchor, user_id)
