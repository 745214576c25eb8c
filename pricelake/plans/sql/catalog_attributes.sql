SELECT id, product_id,
  list_filter(from_json(json_extract(payload, '$.attributes'), '[{"id":"VARCHAR","value_name":"VARCHAR"}]'), lambda e: e.id = 'BRAND')[1].value_name AS brand, list_filter(from_json(json_extract(payload, '$.attributes'), '[{"id":"VARCHAR","value_name":"VARCHAR"}]'), lambda e: e.id = 'LINE')[1].value_name AS line, list_filter(from_json(json_extract(payload, '$.attributes'), '[{"id":"VARCHAR","value_name":"VARCHAR"}]'), lambda e: e.id = 'MODEL')[1].value_name AS model, list_filter(from_json(json_extract(payload, '$.attributes'), '[{"id":"VARCHAR","value_name":"VARCHAR"}]'), lambda e: e.id = 'COLOR')[1].value_name AS color, list_filter(from_json(json_extract(payload, '$.attributes'), '[{"id":"VARCHAR","value_name":"VARCHAR"}]'), lambda e: e.id = 'INTERNAL_MEMORY')[1].value_name AS internal_memory, list_filter(from_json(json_extract(payload, '$.attributes'), '[{"id":"VARCHAR","value_name":"VARCHAR"}]'), lambda e: e.id = 'RAM')[1].value_name AS ram
FROM (
  SELECT id, product_id, CASE WHEN json_valid(payload) THEN payload END AS payload
  FROM api_responses WHERE endpoint = '/products/{id}' AND status = 200
)
