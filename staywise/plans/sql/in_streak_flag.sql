WITH anchors AS (SELECT * FROM (VALUES (17), (24), (31)) t(anchor)),
seen AS (
  SELECT user_id, register_day AS day FROM register_log
  UNION ALL SELECT user_id, day FROM launch_log
  UNION ALL SELECT user_id, day FROM create_log
  UNION ALL SELECT user_id, day FROM activity_log),
cohort AS (
  SELECT DISTINCT a.anchor, s.user_id FROM anchors a
  JOIN seen s ON s.day BETWEEN a.anchor - 16 AND a.anchor - 1
  WHERE s.user_id IS NOT NULL)
SELECT c.anchor, c.user_id,
  CAST(CASE WHEN EXISTS (SELECT 1 FROM launch_log l WHERE l.user_id = c.user_id AND l.day = c.anchor - 1)
        AND EXISTS (SELECT 1 FROM launch_log l WHERE l.user_id = c.user_id AND l.day = c.anchor - 2)
       THEN 1 ELSE 0 END AS INTEGER) AS in_streak
FROM cohort c
