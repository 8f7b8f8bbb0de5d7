SELECT anchor, user_id, avg(1 - score) AS p0, avg(score) AS p1, CAST(count(*) AS INTEGER) AS models,
  CAST(CASE WHEN avg(score) > avg(1 - score) THEN 1 ELSE 0 END AS INTEGER) AS predicted
FROM model_scores WHERE run_id IN ('gbt_main', 'gbt_alt', 'forest') AND score IS NOT NULL AND NOT isnan(score)
GROUP BY anchor, user_id
