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
  ON x.day BETWEEN a.anchor - 16 AND a.anchor - 1 WHERE x.user_id IS NOT NULL), act_days AS (
  SELECT anchor, user_id, day, count(*) AS n FROM w_act GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY anchor, user_id ORDER BY n DESC, day) AS rn FROM act_days)
SELECT c.anchor, c.user_id, CAST(r.day AS INTEGER) AS peak_day, CAST(r.n AS BIGINT) AS peak_n,
  CAST(c.anchor - r.day AS INTEGER) AS peak_distance
FROM cohort c LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) r USING (anchor, user_id)
