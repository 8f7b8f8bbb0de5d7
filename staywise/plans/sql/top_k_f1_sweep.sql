WITH sc AS (SELECT * FROM model_scores WHERE anchor IN (17, 24) AND score IS NOT NULL AND NOT isnan(score)),
launched AS (
  SELECT DISTINCT a.anchor, l.user_id FROM (SELECT * FROM (VALUES (17), (24)) t(anchor)) a
  JOIN launch_log l ON l.day BETWEEN a.anchor AND a.anchor + 6),
lab AS (
  SELECT sc.run_id, sc.anchor, sc.user_id, sc.score, CASE WHEN l.user_id IS NULL THEN 0 ELSE 1 END AS label
  FROM sc LEFT JOIN launched l USING (anchor, user_id)),
ranked AS (
  SELECT run_id, anchor, score, label,
    row_number() OVER (PARTITION BY run_id, anchor ORDER BY score DESC, user_id) AS rk,
    count(*) OVER (PARTITION BY run_id, anchor) AS r,
    sum(label) OVER (PARTITION BY run_id, anchor) AS p,
    sum(label) OVER (PARTITION BY run_id, anchor ORDER BY score DESC, user_id ROWS UNBOUNDED PRECEDING) AS tp_at
  FROM lab),
ks AS (SELECT range AS k FROM range(20000, 40001, 200)),
g AS (SELECT DISTINCT run_id, anchor, r, p FROM ranked),
sw AS (
  SELECT g.run_id, g.anchor, ks.k, x.tp_at AS tp, least(ks.k, g.r) AS listed, g.p, x.score AS cutoff
  FROM g CROSS JOIN ks JOIN ranked x ON x.run_id = g.run_id AND x.anchor = g.anchor AND x.rk = least(ks.k, g.r)),
f AS (SELECT *, CASE WHEN tp = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + (listed - tp) + (p - tp)) END AS f1 FROM sw)
SELECT run_id, anchor, CAST(k AS INTEGER) AS k, f1,
  CAST(CASE WHEN row_number() OVER (PARTITION BY run_id, anchor ORDER BY f1 DESC, k DESC) = 1 THEN 1 ELSE 0 END AS INTEGER) AS best,
  cutoff
FROM f
