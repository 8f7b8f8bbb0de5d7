SELECT run_id, anchor, user_id,
  CAST(CASE WHEN rk <= floor(r * 0.577137) THEN 1 ELSE 0 END AS INTEGER) AS predicted FROM (
  SELECT run_id, anchor, user_id,
    row_number() OVER (PARTITION BY run_id, anchor ORDER BY score DESC, user_id) AS rk,
    count(*) OVER (PARTITION BY run_id, anchor) AS r
  FROM model_scores WHERE score IS NOT NULL AND NOT isnan(score))
