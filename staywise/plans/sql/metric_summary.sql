WITH s AS (
  SELECT run_id, seed, CAST(count(*) AS BIGINT) AS folds, avg(auc) AS auc, avg(f1) AS f1, avg(best_round) AS best_round
  FROM fold_results GROUP BY ALL)
SELECT * FROM s
UNION ALL
SELECT run_id, NULL, CAST(sum(folds) AS BIGINT), avg(auc), avg(f1), avg(best_round) FROM s GROUP BY run_id
