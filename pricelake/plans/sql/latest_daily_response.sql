SELECT id, run_id, snapshot_date, status, product_id, fetched_at, payload
FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date, product_id ORDER BY fetched_at DESC, id DESC) AS rn
  FROM api_responses
  WHERE endpoint = '/products/{id}/items' AND product_id IS NOT NULL
) t
WHERE rn = 1 AND status = 200
