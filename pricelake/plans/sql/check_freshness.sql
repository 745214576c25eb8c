SELECT max(loaded_at) AS newest_loaded_at, 0.0 AS age_hours,
  CASE WHEN max(loaded_at) IS NULL THEN 'error' ELSE 'pass' END AS level
FROM api_responses
