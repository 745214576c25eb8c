SELECT product_id,
  payload->>'$.name' AS name,
  payload->>'$.domain_id' AS domain_id,
  payload->>'$.family_name' AS family_name,
  payload->>'$.status' AS catalog_status,
  list_filter(from_json(json_extract(payload, '$.attributes'), '[{"id":"VARCHAR","value_name":"VARCHAR"}]'), lambda e: e.id = 'BRAND')[1].value_name AS brand, list_filter(from_json(json_extract(payload, '$.attributes'), '[{"id":"VARCHAR","value_name":"VARCHAR"}]'), lambda e: e.id = 'LINE')[1].value_name AS line, list_filter(from_json(json_extract(payload, '$.attributes'), '[{"id":"VARCHAR","value_name":"VARCHAR"}]'), lambda e: e.id = 'MODEL')[1].value_name AS model, list_filter(from_json(json_extract(payload, '$.attributes'), '[{"id":"VARCHAR","value_name":"VARCHAR"}]'), lambda e: e.id = 'COLOR')[1].value_name AS color, list_filter(from_json(json_extract(payload, '$.attributes'), '[{"id":"VARCHAR","value_name":"VARCHAR"}]'), lambda e: e.id = 'INTERNAL_MEMORY')[1].value_name AS internal_memory, list_filter(from_json(json_extract(payload, '$.attributes'), '[{"id":"VARCHAR","value_name":"VARCHAR"}]'), lambda e: e.id = 'RAM')[1].value_name AS ram,
  fetched_at AS detail_fetched_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY fetched_at DESC, id DESC) AS rn
  FROM api_responses
  WHERE endpoint = '/products/{id}' AND status = 200 AND payload IS NOT NULL AND json_valid(payload) AND (payload->>'$.id') IS NOT NULL
) t
WHERE rn = 1
