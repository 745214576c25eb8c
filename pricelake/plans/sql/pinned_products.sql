-- uses: resolve_product_refs
WITH pins AS (
  SELECT product_id, priority, pin_group FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY priority) AS rn
    FROM resolve_product_refs WHERE product_id IS NOT NULL) t WHERE rn = 1
), det AS (
  SELECT product_id, coalesce(CASE WHEN json_valid(payload) THEN payload->>'$.name' END, '') AS name,
    CASE WHEN json_valid(payload) THEN payload->>'$.domain_id' END AS domain_id
  FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY fetched_at DESC, id DESC) AS rn
    FROM api_responses WHERE endpoint = '/products/{id}' AND status = 200) t WHERE rn = 1
)
SELECT p.product_id, d.name, d.domain_id, coalesce(p.pin_group, 'favoritos') AS search, p.priority
FROM pins p JOIN det d ON d.product_id = p.product_id
