WITH sc AS (SELECT * FROM model_scores WHERE anchor IN (17, 24) AND score IS NOT NULL AND NOT isnan(score)),
launched AS (
  SELECT DISTINCT a.anchor, l.user_id FROM (SELECT * FROM (VALUES (17), (24)) t(anchor)) a
  JOIN launch_log l ON l.day BETWEEN a.anchor AND a.anchor + 6),
lab AS (
  SELECT sc.run_id, sc.anchor, sc.user_id, sc.score, CASE WHEN l.user_id IS NULL THEN 0 ELSE 1 END AS label
  FROM sc LEFT JOIN launched l USING (anchor, user_id)),
ts AS (SELECT range / 100.0 AS t FROM range(35, 56)),
c AS (
  SELECT run_id, anchor, ts.t,
    count(*) FILTER (WHERE score >= ts.t AND label = 1) AS tp,
    count(*) FILTER (WHERE score >= ts.t AND label = 0) AS fp,
    count(*) FILTER (WHERE score < ts.t AND label = 1) AS fn
  FROM lab, ts GROUP BY ALL),
f AS (SELECT *, CASE WHEN tp = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1 FROM c)
SELECT run_id, anchor, CAST(t AS DOUBLE) AS threshold, f1,
  CAST(CASE WHEN row_number() OVER (PARTITION BY run_id, anchor ORDER BY f1 DESC, t ASC) = 1 THEN 1 ELSE 0 END AS INTEGER) AS best
FROM f
