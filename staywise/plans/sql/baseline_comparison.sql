WITH days AS (
    SELECT user_id, register_day AS day, 'register' AS log FROM register_log
    UNION ALL SELECT user_id, day, 'launch' FROM launch_log
    UNION ALL SELECT user_id, day, 'create' FROM create_log
    UNION ALL SELECT user_id, day, 'act' FROM activity_log
), cohort AS (
    SELECT anchor, user_id, bool_or(log = 'create' OR log = 'act' AND day >= anchor - 7) AS ruled
    FROM days, (VALUES (17), (24)) t(anchor) WHERE day BETWEEN anchor - 16 AND anchor - 1 GROUP BY ALL
), labelled AS (
    SELECT c.*, EXISTS (SELECT 1 FROM launch_log l WHERE l.user_id = c.user_id AND l.day BETWEEN c.anchor AND c.anchor + 6) AS back FROM cohort c
), picks AS (
    SELECT r.anchor, r.run_id, l.user_id, l.back, coalesce(s.picked, false) AS picked
    FROM (SELECT DISTINCT anchor, run_id FROM model_scores WHERE anchor IN (17, 24)) r JOIN labelled l ON l.anchor = r.anchor
    LEFT JOIN (
        SELECT anchor, run_id, user_id, bool_or(NOT isnan(score) AND score >= 0.396) AS picked FROM model_scores GROUP BY ALL
    ) s ON s.anchor = r.anchor AND s.run_id = r.run_id AND s.user_id = l.user_id
    UNION ALL SELECT anchor, NULL, user_id, back, ruled FROM labelled
), counts AS (
    SELECT anchor, run_id, count(*) AS users, count_if(picked) AS selected, count_if(back) AS returned, count_if(picked AND back) AS hits
    FROM picks GROUP BY ALL
)
SELECT anchor, run_id, users, selected, returned, hits, hits / nullif(selected, 0) AS precision, hits / nullif(returned, 0) AS recall,
    coalesce(2 * hits / nullif(selected + returned, 0), 0) AS f1
FROM counts
