-- uses: recent_runs
WITH n AS (SELECT max(ts) AS now FROM run_events),
a AS (
  SELECT max(started_at) FILTER (WHERE status = 'success') AS last_success_at,
    avg(CASE WHEN status = 'success' THEN 1.0 ELSE 0.0 END) FILTER (WHERE status <> 'running') AS success_rate,
    quantile_cont(CAST(duration_s AS DOUBLE), 0.5) FILTER (WHERE status = 'success') AS median_duration_s
  FROM recent_runs
)
SELECT a.last_success_at, CAST(epoch_us(n.now) - epoch_us(a.last_success_at) AS DOUBLE) / 3.6e9 AS hours_since,
  a.success_rate, a.median_duration_s,
  coalesce(CAST(epoch_us(n.now) - epoch_us(a.last_success_at) AS DOUBLE) / 3.6e9 > 26, false) AS stale
FROM a, n
