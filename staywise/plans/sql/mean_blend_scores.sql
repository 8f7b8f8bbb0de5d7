SELECT user_id, avg(CASE WHEN score IS NOT NULL AND NOT isnan(score) THEN score END) AS score,
  CAST(count(CASE WHEN score IS NOT NULL AND NOT isnan(score) THEN 1 END) AS INTEGER) AS members
FROM model_scores WHERE anchor = 31 AND run_id IN ('bag_s2018', 'bag_s2019', 'bag_s2020', 'bag_s2021', 'bag_s2022',
  'bag_s2023', 'bag_s2024', 'bag_s2025', 'bag_s2026', 'bag_s2027')
GROUP BY user_id
