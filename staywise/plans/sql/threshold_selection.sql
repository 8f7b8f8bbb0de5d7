SELECT run_id, anchor, user_id,
  CAST(CASE WHEN NOT (score IS NOT NULL AND NOT isnan(score)) THEN NULL WHEN score >= 0.396::DOUBLE THEN 1 ELSE 0 END AS INTEGER) AS predicted
FROM model_scores
