SELECT user_id, day, page, video_id, author_id, action_type, recv_ts,
  CAST(count(*) OVER (PARTITION BY user_id, day) AS BIGINT) AS n
FROM activity_log
