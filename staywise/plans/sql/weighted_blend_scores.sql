WITH m AS (SELECT anchor, user_id, max(CASE WHEN score IS NOT NULL AND NOT isnan(score) THEN score END) AS s FROM model_scores WHERE run_id = 'gbt_main' GROUP BY ALL),
a AS (SELECT anchor, user_id, max(score) AS s FROM model_scores WHERE run_id = 'gbt_alt' AND score IS NOT NULL AND NOT isnan(score) GROUP BY ALL)
SELECT m.anchor, m.user_id,
  CASE WHEN m.s IS NULL THEN NULL WHEN a.s IS NULL THEN m.s ELSE 0.45::DOUBLE * m.s + 0.55::DOUBLE * a.s END AS score
FROM m LEFT JOIN a USING (anchor, user_id)
