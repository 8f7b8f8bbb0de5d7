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
gaps AS (
  SELECT anchor, user_id, day - lag(day) OVER (PARTITION BY anchor, user_id ORDER BY day) - 1 AS gap FROM w_launch),
st AS (SELECT anchor, user_id, count(*) FILTER (WHERE gap = 0) AS z, count(*) AS rows FROM gaps GROUP BY ALL)
SELECT c.anchor, c.user_id, CAST(coalesce(st.z, 0) AS BIGINT) AS zero_gaps,
  CASE WHEN coalesce(st.rows, 0) < 2 THEN NULL ELSE st.z / (st.rows - 1) END AS ratio
FROM cohort c LEFT JOIN st USING (anchor, user_id)
