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
d AS (
  SELECT anchor, user_id, day, n, n - lag(n) OVER (PARTITION BY anchor, user_id ORDER BY day) AS delta,
         avg(n) OVER (PARTITION BY anchor, user_id) AS mean_n,
         row_number() OVER (PARTITION BY anchor, user_id ORDER BY day DESC) AS from_last
  FROM act_days),
st AS (SELECT anchor, user_id, var_samp(n) / count(*) AS n_var, var_samp(delta) / count(*) AS delta_var FROM d GROUP BY ALL)
SELECT c.anchor, c.user_id, st.n_var, st.delta_var FROM cohort c LEFT JOIN st USING (anchor, user_id)
