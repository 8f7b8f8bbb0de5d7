WITH act AS (SELECT DISTINCT user_id, day FROM launch_log WHERE day BETWEEN 1 AND 30),
each AS (
    SELECT d.day AS day, u.user_id AS user_id, max(a.day) FILTER (a.day = d.day) IS NOT NULL AS today, max(a.day) FILTER (a.day < d.day) AS before,
        coalesce(max(a.day) FILTER (a.day <= d.day) >= d.day - 6, false) AS week, max(a.day) FILTER (a.day <= d.day) = d.day - 7 AS gone
    FROM (SELECT CAST(range AS INTEGER) AS day FROM range(1, 31)) d CROSS JOIN (SELECT DISTINCT user_id FROM act) u
    LEFT JOIN act a ON a.user_id = u.user_id GROUP BY d.day, u.user_id
)
SELECT day, count_if(today) AS active, count_if(today AND before IS NULL) AS new_users, count_if(today AND before >= day - 7) AS kept,
    count_if(today AND before < day - 7) AS returned, count_if(gone) AS lost, count_if(week) AS weekly
FROM each GROUP BY day
