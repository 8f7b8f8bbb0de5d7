WITH sc AS (SELECT * FROM model_scores WHERE anchor IN (17, 24) AND score IS NOT NULL AND NOT isnan(score)),
launched AS (
  SELECT DISTINCT a.anchor, l.user_id FROM (SELECT * FROM (VALUES (17), (24)) t(anchor)) a
  JOIN launch_log l ON l.day BETWEEN a.anchor AND a.anchor + 6),
lab AS (
  SELECT sc.run_id, sc.anchor, sc.user_id, sc.score, CASE WHEN l.user_id IS NULL THEN 0 ELSE 1 END AS label
  FROM sc LEFT JOIN launched l USING (anchor, user_id)),
c AS (
  SELECT run_id, anchor,
    count(*) FILTER (WHERE score >= 0.396::DOUBLE AND label = 1) AS tp,
    count(*) FILTER (WHERE score >= 0.396::DOUBLE AND label = 0) AS fp,
    count(*) FILTER (WHERE score < 0.396::DOUBLE AND label = 1) AS fn
  FROM lab GROUP BY ALL)
SELECT run_id, anchor, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn,
  CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS recall,
  CASE WHEN tp = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c
