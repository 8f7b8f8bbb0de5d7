WITH v AS (
  SELECT anchor, user_id, CASE WHEN avg(score) > avg(1 - score) THEN 1 ELSE 0 END AS predicted
  FROM model_scores WHERE anchor IN (17, 24) AND run_id IN ('gbt_main', 'gbt_alt', 'forest') AND score IS NOT NULL AND NOT isnan(score)
  GROUP BY ALL),
launched AS (
  SELECT DISTINCT a.anchor, l.user_id FROM (SELECT * FROM (VALUES (17), (24)) t(anchor)) a
  JOIN launch_log l ON l.day BETWEEN a.anchor AND a.anchor + 6)
SELECT v.anchor, CAST(count(*) AS BIGINT) AS rows,
  avg(CASE WHEN v.predicted = CASE WHEN l.user_id IS NULL THEN 0 ELSE 1 END THEN 1.0 ELSE 0.0 END) AS accuracy
FROM v LEFT JOIN launched l USING (anchor, user_id) GROUP BY v.anchor
