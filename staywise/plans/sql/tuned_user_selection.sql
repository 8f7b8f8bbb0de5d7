WITH present AS (
    SELECT *, EXISTS (SELECT 1 FROM launch_log l WHERE l.user_id = s.user_id AND l.day BETWEEN 24 AND 30) AS back
    FROM model_scores s WHERE score IS NOT NULL AND NOT isnan(score)
), tries AS (
    SELECT c.run_id, c.score AS cutoff, count_if(p.back AND p.score >= c.score) AS tp, count_if(p.score >= c.score) AS listed, count_if(p.back) AS ones
    FROM (SELECT DISTINCT run_id, score FROM present WHERE anchor = 24) c JOIN present p ON p.run_id = c.run_id AND p.anchor = 24 GROUP BY ALL
), best AS (
    SELECT run_id, cutoff FROM tries WHERE ones > 0 QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY 2 * tp / (listed + ones) DESC, cutoff) = 1
)
SELECT run_id, user_id, score, cutoff FROM present JOIN best USING (run_id) WHERE anchor = 31 AND score >= cutoff
