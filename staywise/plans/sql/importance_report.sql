WITH s AS (SELECT run_id, feature, sum(gain) AS gain FROM feature_gains GROUP BY ALL)
SELECT run_id, feature, gain, 100 * gain / sum(gain) OVER (PARTITION BY run_id) AS percent,
  CAST(row_number() OVER (PARTITION BY run_id ORDER BY gain DESC, feature) AS INTEGER) AS rank
FROM s
