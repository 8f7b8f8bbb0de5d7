WITH sc AS (SELECT * FROM model_scores WHERE anchor IN (17, 24) AND score IS NOT NULL AND NOT isnan(score)),
launched AS (
  SELECT DISTINCT a.anchor, l.user_id FROM (SELECT * FROM (VALUES (17), (24)) t(anchor)) a
  JOIN launch_log l ON l.day BETWEEN a.anchor AND a.anchor + 6),
lab AS (
  SELECT sc.run_id, sc.anchor, sc.user_id, sc.score, CASE WHEN l.user_id IS NULL THEN 0 ELSE 1 END AS label
  FROM sc LEFT JOIN launched l USING (anchor, user_id)),
pairs AS (
  SELECT p.run_id, p.anchor,
    sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS wins
  FROM lab p JOIN lab n ON p.run_id = n.run_id AND p.anchor = n.anchor AND p.label = 1 AND n.label = 0
  GROUP BY ALL),
cls AS (SELECT run_id, anchor, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM lab GROUP BY ALL)
SELECT cls.run_id, cls.anchor, CASE WHEN pos = 0 OR neg = 0 THEN NULL ELSE pairs.wins / (pos * neg) END AS auc,
  CAST(pos AS BIGINT) AS positives, CAST(neg AS BIGINT) AS negatives
FROM cls LEFT JOIN pairs USING (run_id, anchor)
