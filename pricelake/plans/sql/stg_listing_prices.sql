-- uses: latest_daily_response
WITH r AS (
  SELECT snapshot_date, product_id, run_id, fetched_at, json_extract(payload, '$.results[*]') AS arr
  FROM latest_daily_response
  WHERE json_valid(payload) AND json_type(payload, '$.results') = 'ARRAY'
), e AS (
  SELECT snapshot_date, product_id, run_id, fetched_at, unnest(arr) AS x, unnest(range(len(arr))) AS pos
  FROM r
), typed AS (
  SELECT snapshot_date, product_id, pos,
    x->>'$.item_id' AS item_id,
    CAST(x->>'$.seller_id' AS BIGINT) AS seller_id,
    CAST(x->>'$.price' AS DECIMAL(14,2)) AS price,
    CAST(x->>'$.original_price' AS DECIMAL(14,2)) AS original_price,
    x->>'$.currency_id' AS currency_id,
    x->>'$.condition' AS condition,
    x->>'$.listing_type_id' AS listing_type_id,
    CAST(x->>'$.shipping.free_shipping' AS BOOLEAN) AS free_shipping,
    x->>'$.shipping.logistic_type' AS logistic_type,
    x->>'$.official_store_id' AS official_store_id,
    x->>'$.seller_address.state.name' AS seller_state,
    x->>'$.seller_address.city.name' AS seller_city,
    x->>'$.warranty' AS warranty,
    from_json(x->'$.tags', '["VARCHAR"]') AS tags,
    run_id, fetched_at
  FROM e
)
SELECT strftime(snapshot_date, '%Y-%m-%d') || '|' || product_id || '|' || item_id AS listing_day_id,
  snapshot_date, product_id, item_id, seller_id, price, original_price, currency_id, condition,
  listing_type_id, free_shipping, logistic_type, official_store_id, seller_state, seller_city, warranty,
  tags, run_id, fetched_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date, product_id, item_id ORDER BY pos) AS rn FROM typed
) t
WHERE rn = 1
