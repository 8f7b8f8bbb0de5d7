WITH days AS (
    SELECT user_id, register_day AS day, NULL AS recv_ts, 'other' AS log FROM register_log
    UNION ALL SELECT user_id, day, recv_ts, 'launch' FROM launch_log
    UNION ALL SELECT user_id, day, NULL, 'other' FROM create_log
    UNION ALL SELECT user_id, day, recv_ts, 'act' FROM activity_log
), late AS (
    SELECT anchor, user_id, log, coalesce(recv_ts >= TIMESTAMP '2026-03-02' + to_days(anchor - 1), false) AS is_late
    FROM days, (VALUES (17), (24), (31)) t(anchor) WHERE day BETWEEN anchor - 16 AND anchor - 1
)
SELECT anchor, user_id, count_if(is_late AND log = 'launch') AS late_launches, count_if(is_late AND log = 'act') AS late_actions, bool_and(is_late) AS newly_seen
FROM late GROUP BY ALL HAVING bool_or(is_late)
