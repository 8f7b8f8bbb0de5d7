SELECT user_id, day, page, video_id, author_id, action_type, recv_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY day DESC, recv_ts DESC NULLS LAST,
    video_id ASC NULLS LAST, page ASC NULLS LAST, author_id ASC NULLS LAST, action_type ASC NULLS LAST) AS rn
  FROM activity_log WHERE user_id IS NOT NULL) WHERE rn = 1
