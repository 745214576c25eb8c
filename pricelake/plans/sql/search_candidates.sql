WITH run AS (
  SELECT arg_max(run_id, (fetched_at, id)) AS r FROM api_responses WHERE endpoint = '/products/search'
), pages AS (
  SELECT a.id, a.fetched_at, a.payload, a.params->>'$.q' AS q, a.params->>'$.site_id' AS site,
    a.params->>'$.status' AS st, a.params->>'$.domain_id' AS dom, TRY_CAST(a.params->>'$.offset' AS INTEGER) AS off
  FROM api_responses a, run
  WHERE a.endpoint = '/products/search' AND a.status = 200 AND a.run_id = run.r AND json_valid(a.params)
), owned AS (
  SELECT p.*, w.priority, w.name AS rule_name,
    row_number() OVER (PARTITION BY w.priority, p.off ORDER BY p.fetched_at DESC, p.id DESC) AS rn
  FROM pages p JOIN watch_rules w ON p.q = w.query AND p.dom IS NOT DISTINCT FROM w.domain_id
    AND p.site = 'MLA' AND p.st = 'active'
  WHERE p.off IN (0, 30, 60, 90)
), res AS (
  SELECT priority, rule_name, off, json_extract(payload, '$.results[*]') AS arr FROM owned
  WHERE rn = 1 AND json_valid(payload) AND json_type(payload, '$.results') = 'ARRAY'
), e AS (
  SELECT priority, rule_name, off, unnest(arr) AS x, unnest(range(len(arr))) AS pos FROM res
)
SELECT priority, rule_name, CAST(off + pos AS INTEGER) AS rank, x->>'$.id' AS product_id, x->>'$.name' AS name,
  x->>'$.domain_id' AS domain_id,
  list_filter(from_json(json_extract(x, '$.attributes'), '[{"id":"VARCHAR","value_name":"VARCHAR"}]'), lambda a: a.id = 'MODEL')[-1].value_name AS model
FROM e
WHERE x->>'$.id' IS NOT NULL AND x->>'$.id' <> ''
