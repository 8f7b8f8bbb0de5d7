WITH sc AS (SELECT * FROM model_scores WHERE anchor IN (17, 24) AND score IS NOT NULL AND NOT isnan(score)),
launched AS (
  SELECT DISTINCT a.anchor, l.user_id FROM (SELECT * FROM (VALUES (17), (24)) t(anchor)) a
  JOIN launch_log l ON l.day BETWEEN a.anchor AND a.anchor + 6),
lab AS (
  SELECT sc.run_id, sc.anchor, sc.user_id, sc.score, CASE WHEN l.user_id IS NULL THEN 0 ELSE 1 END AS label
  FROM sc LEFT JOIN launched l USING (anchor, user_id))
SELECT run_id, anchor, user_id, score, CAST(label AS INTEGER) AS label,
  CAST(CASE WHEN score >= 0.396::DOUBLE THEN 1 ELSE 0 END AS INTEGER) AS predicted
FROM lab WHERE (CASE WHEN score >= 0.396::DOUBLE THEN 1 ELSE 0 END) <> label
