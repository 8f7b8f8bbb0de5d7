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
  FROM cohort c JOIN reg r ON r.user_id = c.user_id AND r.register_day < c.anchor), w_act AS (
  SELECT a.anchor, x.* FROM anchors a JOIN activity_log x
  ON x.day BETWEEN a.anchor - 16 AND a.anchor - 1 WHERE x.user_id IS NOT NULL), act_days AS (
  SELECT anchor, user_id, day, count(*) AS n FROM w_act GROUP BY ALL),
eng AS (SELECT anchor, user_id, day, count(*) AS e FROM w_act WHERE action_type >= 1 GROUP BY ALL),
st AS (
  SELECT anchor, user_id, max(e) AS max, min(e) AS min, avg(e) AS mean, median(e) AS median,
         var_samp(e) AS var, count(*) AS days, sum(e) AS rows_,
         arg_max(day, e * 100 - day) AS peak_day
  FROM eng GROUP BY ALL),
allm AS (SELECT anchor, user_id, avg(n) AS all_mean FROM act_days GROUP BY ALL)
SELECT c.anchor, c.user_id, CAST(st.max AS BIGINT) AS max, CAST(st.min AS BIGINT) AS min, st.mean, st.median, st.var,
  CAST(coalesce(st.days, 0) AS BIGINT) AS days,
  CASE WHEN st.days IS NULL OR r.tenure IS NULL THEN NULL ELSE st.rows_ / r.tenure END AS rate,
  CAST(st.peak_day AS INTEGER) AS peak_day,
  st.mean / allm.all_mean AS mean_ratio
FROM cohort c LEFT JOIN st USING (anchor, user_id) LEFT JOIN allm USING (anchor, user_id)
LEFT JOIN reg_at r USING (anchor, user_id)
