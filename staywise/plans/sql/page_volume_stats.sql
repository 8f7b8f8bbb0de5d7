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
  ON x.day BETWEEN a.anchor - 16 AND a.anchor - 1 WHERE x.user_id IS NOT NULL),
pages AS (SELECT range AS page FROM range(0, 4)),
pd AS (SELECT anchor, user_id, page, day, count(*) AS m FROM w_act WHERE page BETWEEN 0 AND 3 GROUP BY ALL),
st AS (
  SELECT anchor, user_id, page, max(m) AS max, min(m) AS min, avg(m) AS mean, median(m) AS median,
         var_samp(m) AS var, count(*) AS days, sum(m) AS rows_
  FROM pd GROUP BY ALL),
tot AS (SELECT anchor, user_id, count(*) AS total FROM w_act GROUP BY ALL)
SELECT c.anchor, c.user_id, CAST(p.page AS INTEGER) AS page,
  CAST(st.max AS BIGINT) AS max, CAST(st.min AS BIGINT) AS min, st.mean, st.median, st.var,
  CAST(coalesce(st.days, 0) AS BIGINT) AS days,
  CASE WHEN r.tenure IS NULL THEN NULL ELSE coalesce(st.rows_, 0) / r.tenure END AS rate,
  CASE WHEN tot.total IS NULL THEN NULL ELSE coalesce(st.rows_, 0) / tot.total END AS share
FROM cohort c CROSS JOIN pages p
LEFT JOIN st ON st.anchor = c.anchor AND st.user_id = c.user_id AND st.page = p.page
LEFT JOIN tot ON tot.anchor = c.anchor AND tot.user_id = c.user_id
LEFT JOIN reg_at r ON r.anchor = c.anchor AND r.user_id = c.user_id
