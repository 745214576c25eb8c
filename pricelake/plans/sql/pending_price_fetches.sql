WITH run AS (SELECT arg_max(run_id, (fetched_at, id)) AS r FROM api_responses WHERE endpoint = '/products/{id}/items')
SELECT t.product_id, t.name FROM tracked_products t
WHERE NOT EXISTS (SELECT 1 FROM api_responses a, run WHERE a.run_id = run.r AND a.endpoint = '/products/{id}/items'
  AND a.product_id = t.product_id)
