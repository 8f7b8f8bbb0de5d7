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
lb AS (SELECT * FROM (VALUES (1), (2), (3), (5), (7), (9), (11), (14), (16)) t(lookback)),
pages AS (SELECT range AS page FROM range(0, 5)),
grid AS (SELECT c.anchor, c.user_id, lb.lookback FROM cohort c, lb),
tot AS (
  SELECT g.anchor, g.user_id, g.lookback, count(a.user_id) AS total,
         count(a.user_id) FILTER (WHERE a.page = 0) AS p0, count(a.user_id) FILTER (WHERE a.page = 1) AS p1,
         count(a.user_id) FILTER (WHERE a.page = 2) AS p2, count(a.user_id) FILTER (WHERE a.page = 3) AS p3,
         count(a.user_id) FILTER (WHERE a.page = 4) AS p4
  FROM grid g LEFT JOIN activity_log a
    ON a.user_id = g.user_id AND a.day BETWEEN g.anchor - g.lookback AND g.anchor - 1
  GROUP BY ALL)
SELECT t.anchor, t.user_id, CAST(p.page AS INTEGER) AS page, CAST(t.lookback AS INTEGER) AS lookback,
  CAST(CASE p.page WHEN 0 THEN p0 WHEN 1 THEN p1 WHEN 2 THEN p2 WHEN 3 THEN p3 ELSE p4 END AS BIGINT) AS rows,
  CASE WHEN t.total = 0 THEN NULL
       ELSE (CASE p.page WHEN 0 THEN p0 WHEN 1 THEN p1 WHEN 2 THEN p2 WHEN 3 THEN p3 ELSE p4 END) / t.total END AS share
FROM tot t, pages p
