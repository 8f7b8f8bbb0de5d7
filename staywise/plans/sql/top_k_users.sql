SELECT user_id, score, CAST(rank AS INTEGER) AS rank FROM (
  SELECT user_id, score, row_number() OVER (ORDER BY score DESC, user_id) AS rank
  FROM model_scores WHERE run_id = 'gbt_main' AND anchor = 31 AND score IS NOT NULL AND NOT isnan(score)) WHERE rank <= 25000
