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
days AS (SELECT DISTINCT anchor, user_id, day FROM w_launch),
runs AS (
  SELECT anchor, user_id, day - row_number() OVER (PARTITION BY anchor, user_id ORDER BY day) AS grp FROM days),
lens AS (SELECT anchor, user_id, grp, count(*) AS len FROM runs GROUP BY ALL HAVING count(*) >= 2),
st AS (
  SELECT anchor, user_id, count(*) AS runs, max(len) AS max, min(len) AS min, sum(len) AS sum,
         avg(len) AS mean, stddev_pop(len) AS std FROM lens GROUP BY ALL)
SELECT c.anchor, c.user_id, CAST(coalesce(st.runs, 0) AS BIGINT) AS runs, CAST(coalesce(st.max, 0) AS BIGINT) AS max,
  CAST(coalesce(st.min, 0) AS BIGINT) AS min, CAST(coalesce(st.sum, 0) AS BIGINT) AS sum,
  coalesce(st.mean, 0) AS mean, coalesce(st.std, 0) AS std
FROM cohort c LEFT JOIN st USING (anchor, user_id)
