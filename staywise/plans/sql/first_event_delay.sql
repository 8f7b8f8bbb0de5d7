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
  FROM cohort c JOIN reg r ON r.user_id = c.user_id AND r.register_day < c.anchor),
fl AS (SELECT c.anchor, c.user_id, min(l.day) AS d FROM cohort c JOIN launch_log l ON l.user_id = c.user_id AND l.day < c.anchor GROUP BY ALL),
fa AS (SELECT c.anchor, c.user_id, min(a.day) AS d FROM cohort c JOIN activity_log a ON a.user_id = c.user_id AND a.day < c.anchor GROUP BY ALL),
fe AS (SELECT c.anchor, c.user_id, min(a.day) AS d FROM cohort c JOIN activity_log a ON a.user_id = c.user_id AND a.day < c.anchor AND a.action_type >= 1 GROUP BY ALL)
SELECT c.anchor, c.user_id,
  CAST(fl.d - r.register_day AS INTEGER) AS launch_delay,
  CAST(fa.d - r.register_day AS INTEGER) AS act_delay,
  CAST(fe.d - r.register_day AS INTEGER) AS engaged_delay
FROM cohort c LEFT JOIN reg_at r USING (anchor, user_id)
LEFT JOIN fl USING (anchor, user_id) LEFT JOIN fa USING (anchor, user_id) LEFT JOIN fe USING (anchor, user_id)
