-- uses: fold_run_log
SELECT CAST(row_number() OVER (ORDER BY started_at DESC NULLS LAST, run_id DESC) AS INTEGER) AS rn,
  run_id, started_at, duration_s, status, triggered_by, discovery, products, listings
FROM fold_run_log
ORDER BY started_at DESC NULLS LAST, run_id DESC
LIMIT 60
