WITH p AS (SELECT * FROM model_scores WHERE anchor = 31 AND score IS NOT NULL AND NOT isnan(score)),
m AS (SELECT user_id, max(score) AS s FROM p WHERE run_id = 'gbt_main' GROUP BY ALL),
a AS (SELECT user_id, max(score) AS s FROM p WHERE run_id = 'gbt_alt' GROUP BY ALL),
f AS (SELECT user_id, max(score) AS s FROM p WHERE run_id = 'forest' GROUP BY ALL),
j AS (SELECT m.user_id, m.s AS s1, coalesce(a.s, m.s) AS s2, coalesce(f.s, m.s) AS s3
      FROM m LEFT JOIN a USING (user_id) LEFT JOIN f USING (user_id)),
b AS (SELECT user_id, 1 / (1 + exp(-((ln(greatest(least(s1, 1 - 1e-15), 1e-15) / (1 - greatest(least(s1, 1 - 1e-15), 1e-15)))) + (ln(greatest(least(s2, 1 - 1e-15), 1e-15) / (1 - greatest(least(s2, 1 - 1e-15), 1e-15)))) + (ln(greatest(least(s3, 1 - 1e-15), 1e-15) / (1 - greatest(least(s3, 1 - 1e-15), 1e-15))))) / 3)) AS score FROM j)
SELECT user_id, score, CAST(rank AS INTEGER) AS rank FROM (
  SELECT user_id, score, row_number() OVER (ORDER BY score DESC, user_id) AS rank FROM b) WHERE rank <= 25000
