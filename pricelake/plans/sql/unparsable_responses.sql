SELECT id, run_id, endpoint, product_id, snapshot_date,
  CASE WHEN payload IS NULL THEN 'null'
       WHEN NOT json_valid(payload) THEN 'not_json'
       WHEN endpoint IN ('/products/{id}/items', '/products/search') AND coalesce(json_type(payload, '$.results'), '') <> 'ARRAY' THEN 'missing_field'
       WHEN endpoint = '/products/{id}' AND (payload->>'$.id') IS NULL THEN 'missing_field'
  END AS reason
FROM api_responses
WHERE status = 200 AND (payload IS NULL OR NOT json_valid(payload)
  OR (endpoint IN ('/products/{id}/items', '/products/search') AND coalesce(json_type(payload, '$.results'), '') <> 'ARRAY')
  OR (endpoint = '/products/{id}' AND (payload->>'$.id') IS NULL))
