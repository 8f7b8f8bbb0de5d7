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
rows_ AS (
  SELECT 'launch' AS log, anchor, user_id, day FROM w_launch
  UNION ALL SELECT 'create', anchor, user_id, day FROM w_create
  UNION ALL SELECT DISTINCT 'act', anchor, user_id, day FROM w_act),
gaps AS (
  SELECT log, anchor, user_id, day,
         day - lag(day) OVER (PARTITION BY log, anchor, user_id ORDER BY day) - 1 AS gap
  FROM rows_),
st AS (
  SELECT log, anchor, user_id, max(gap) AS max, min(gap) AS min,
         coalesce(sum(gap), 0) / count(*) AS avg, var_samp(gap) AS var, count(*) AS rows
  FROM gaps GROUP BY ALL),
logs AS (SELECT * FROM (VALUES ('launch'), ('create'), ('act')) t(log))
SELECT c.anchor, c.user_id, logs.log, CAST(st.max AS INTEGER) AS max, CAST(st.min AS INTEGER) AS min,
  st.avg, st.var, CAST(coalesce(st.rows, 0) AS BIGINT) AS rows
FROM cohort c CROSS JOIN logs
LEFT JOIN st ON st.anchor = c.anchor AND st.user_id = c.user_id AND st.log = logs.log
