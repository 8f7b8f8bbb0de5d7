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
  ON x.day BETWEEN a.anchor - 16 AND a.anchor - 1 WHERE x.user_id IS NOT NULL),
ordered AS (
  SELECT anchor, user_id, day,
         row_number() OVER (PARTITION BY anchor, user_id ORDER BY day DESC) AS rn FROM w_launch),
lg AS (
  SELECT a.anchor, a.user_id, a.day - b.day - 1 AS last_gap
  FROM ordered a JOIN ordered b ON a.anchor = b.anchor AND a.user_id = b.user_id AND a.rn = 1 AND b.rn = 2)
SELECT c.anchor, c.user_id, CAST(lg.last_gap AS INTEGER) AS last_gap
FROM cohort c LEFT JOIN lg USING (anchor, user_id)
