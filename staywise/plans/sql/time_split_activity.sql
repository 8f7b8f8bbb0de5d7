SELECT *, CASE WHEN day < 24 THEN 'train' ELSE 'valid' END AS split FROM activity_log
