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
reg AS (
  SELECT user_id, register_day, register_type, device_type FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id
      ORDER BY register_day, register_type NULLS LAST, device_type NULLS LAST) AS rn
    FROM register_log WHERE user_id IS NOT NULL AND register_day IS NOT NULL) WHERE rn = 1),
reg_at AS (
  SELECT c.anchor, c.user_id, r.register_day, r.register_type, r.device_type,
         LEAST(c.anchor - r.register_day, 16) AS tenure
  FROM cohort c JOIN reg r ON r.user_id = c.user_id AND r.register_day < c.anchor), w_launch AS (
  SELECT a.anchor, x.* FROM anchors a JOIN launch_log x
  ON x.day BETWEEN a.anchor - 16 AND a.anchor - 1 WHERE x.user_id IS NOT NULL), w_act AS (
  SELECT a.anchor, x.* FROM anchors a JOIN activity_log x
  ON x.day BETWEEN a.anchor - 16 AND a.anchor - 1 WHERE x.user_id IS NOT NULL),
l AS (SELECT anchor, user_id, count(*) AS n FROM w_launch GROUP BY ALL),
ac AS (SELECT anchor, user_id, count(*) AS n FROM w_act GROUP BY ALL)
SELECT c.anchor, c.user_id,
  CASE WHEN r.tenure IS NULL THEN NULL ELSE coalesce(l.n, 0) / r.tenure END AS launch_rate,
  CASE WHEN r.tenure IS NULL THEN NULL ELSE coalesce(ac.n, 0) / r.tenure END AS act_rate
FROM cohort c LEFT JOIN reg_at r USING (anchor, user_id)
LEFT JOIN l USING (anchor, user_id) LEFT JOIN ac USING (anchor, user_id)
