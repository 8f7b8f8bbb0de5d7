WITH days AS (
    SELECT user_id, register_day AS day FROM register_log
    UNION ALL SELECT user_id, day FROM launch_log
    UNION ALL SELECT user_id, day FROM create_log
    UNION ALL SELECT user_id, day FROM activity_log
), cohort AS (
    SELECT DISTINCT anchor, user_id FROM days, (VALUES (17), (24), (31)) t(anchor) WHERE day BETWEEN anchor - 16 AND anchor - 1
)
SELECT s.run_id, s.anchor, s.user_id, s.score, c.user_id IS NOT NULL AS in_cohort,
    CAST(CASE WHEN c.user_id IS NULL OR s.anchor = 31 THEN NULL
        WHEN EXISTS (SELECT 1 FROM launch_log l WHERE l.user_id = s.user_id AND l.day BETWEEN s.anchor AND s.anchor + 6) THEN 1
        ELSE 0 END AS INTEGER) AS label
FROM model_scores s LEFT JOIN cohort c ON c.anchor = s.anchor AND c.user_id = s.user_id
