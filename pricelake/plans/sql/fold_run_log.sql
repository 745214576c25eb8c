WITH s AS (
  SELECT run_id, ts AS started_at, triggered_by FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY ts) AS rn FROM run_events WHERE kind = 'start') t WHERE rn = 1
), f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY ts DESC) AS rn FROM run_events WHERE kind = 'finish') t WHERE rn = 1
), ids AS (SELECT DISTINCT run_id FROM run_events)
SELECT i.run_id, s.started_at, f.ts AS finished_at,
  CAST(CASE WHEN f.ts IS NULL OR s.started_at IS NULL THEN NULL ELSE
    CAST(((epoch_us(f.ts) - epoch_us(s.started_at)) * 2 + sign(epoch_us(f.ts) - epoch_us(s.started_at)) * 100000) // 200000 AS DECIMAL(20,0)) * 0.1 END AS DECIMAL(10,1)) AS duration_s,
  coalesce(f.status, 'running') AS status, f.discovery, f.products, f.products_with_sellers,
  f.products_without_sellers, f.listings, f.http, f.error, s.triggered_by
FROM ids i LEFT JOIN s ON s.run_id = i.run_id LEFT JOIN f ON f.run_id = i.run_id
