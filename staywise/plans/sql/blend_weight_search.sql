WITH sc AS (SELECT * FROM model_scores WHERE anchor IN (17, 24) AND score IS NOT NULL AND NOT isnan(score)),
launched AS (
  SELECT DISTINCT a.anchor, l.user_id FROM (SELECT * FROM (VALUES (17), (24)) t(anchor)) a
  JOIN launch_log l ON l.day BETWEEN a.anchor AND a.anchor + 6),
lab AS (
  SELECT sc.run_id, sc.anchor, sc.user_id, sc.score, CASE WHEN l.user_id IS NULL THEN 0 ELSE 1 END AS label
  FROM sc LEFT JOIN launched l USING (anchor, user_id)),
pairs AS (
  SELECT anchor, user_id, max(label) AS label,
    max(score) FILTER (WHERE run_id = 'gbt_main') AS p1, max(score) FILTER (WHERE run_id = 'gbt_alt') AS p2
  FROM lab WHERE run_id IN ('gbt_main', 'gbt_alt') GROUP BY ALL),
ws AS (SELECT range / 100.0 AS w FROM range(30, 70)),
c AS (
  SELECT ws.w,
    count(*) FILTER (WHERE ws.w * p1 + (1 - ws.w) * p2 >= 0.396::DOUBLE AND label = 1) AS tp,
    count(*) FILTER (WHERE ws.w * p1 + (1 - ws.w) * p2 >= 0.396::DOUBLE AND label = 0) AS fp,
    count(*) FILTER (WHERE ws.w * p1 + (1 - ws.w) * p2 < 0.396::DOUBLE AND label = 1) AS fn
  FROM pairs, ws WHERE p1 IS NOT NULL AND p2 IS NOT NULL GROUP BY ws.w),
f AS (SELECT w, CASE WHEN tp = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1 FROM c)
SELECT CAST(w AS DOUBLE) AS w, f1,
  CAST(CASE WHEN row_number() OVER (ORDER BY f1 DESC, w DESC) = 1 THEN 1 ELSE 0 END AS INTEGER) AS best
FROM f
