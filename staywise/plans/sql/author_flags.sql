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
w_act AS (
  SELECT a.anchor, x.* FROM anchors a JOIN activity_log x
  ON x.day BETWEEN a.anchor - 16 AND a.anchor - 1 WHERE x.user_id IS NOT NULL),
actors AS (SELECT DISTINCT anchor, user_id FROM w_act),
authors AS (SELECT DISTINCT anchor, author_id AS user_id FROM w_act WHERE author_id IS NOT NULL),
both_ AS (SELECT * FROM actors INTERSECT SELECT * FROM authors)
SELECT c.anchor, c.user_id, CAST(CASE WHEN b.user_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS is_author
FROM cohort c LEFT JOIN both_ b USING (anchor, user_id)
