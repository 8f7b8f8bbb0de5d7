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
launched AS (
  SELECT DISTINCT a.anchor, l.user_id FROM anchors a
  JOIN launch_log l ON l.day BETWEEN a.anchor AND a.anchor + 6),
labelled AS (
SELECT c.anchor, c.user_id,
  CAST(CASE WHEN c.anchor + 6 > 30 THEN NULL WHEN l.user_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS label
FROM cohort c LEFT JOIN launched l USING (anchor, user_id))
SELECT CAST(anchor AS INTEGER) AS anchor, COUNT(*) AS users, COUNT(label) AS labelled,
  CAST(SUM(label) AS BIGINT) AS returning, AVG(CAST(label AS DOUBLE)) AS return_rate
FROM labelled GROUP BY anchor
