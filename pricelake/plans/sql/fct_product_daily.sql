-- uses: stg_listing_prices
WITH g AS (
  SELECT snapshot_date, product_id, count(*) AS sellers, min(price) AS min_price, max(price) AS max_price,
    list_sort(list(price) FILTER (WHERE price IS NOT NULL)) AS arr,
    min(price) FILTER (WHERE condition = 'new') AS min_price_new,
    count(*) FILTER (WHERE free_shipping) AS sellers_free_shipping
  FROM stg_listing_prices GROUP BY snapshot_date, product_id
), p AS (
  SELECT *, lag(min_price) OVER (PARTITION BY product_id ORDER BY snapshot_date) AS prev_min_price FROM g
)
SELECT strftime(snapshot_date, '%Y-%m-%d') || '|' || product_id AS product_day_id, snapshot_date, product_id,
  sellers, min_price, CASE WHEN len(arr) = 0 THEN NULL WHEN len(arr) % 2 = 1 THEN arr[len(arr) // 2 + 1] ELSE CAST(CAST((CAST((arr[len(arr) // 2]) * 100 AS HUGEINT) + CAST((arr[len(arr) // 2 + 1]) * 100 AS HUGEINT) + 1) // 2 AS DECIMAL(24,0)) * 0.01 AS DECIMAL(14,2)) END AS median_price, max_price, arr[2] AS second_min_price,
  CASE WHEN (min_price) IS NULL OR (min_price) = 0 OR (arr[2]) IS NULL THEN NULL ELSE CAST(CAST(sign((10000 * (CAST((arr[2]) * 100 AS HUGEINT) - CAST((min_price) * 100 AS HUGEINT)))) * sign(CAST((min_price) * 100 AS HUGEINT)) * ((2 * abs((10000 * (CAST((arr[2]) * 100 AS HUGEINT) - CAST((min_price) * 100 AS HUGEINT)))) + abs(CAST((min_price) * 100 AS HUGEINT))) // (2 * abs(CAST((min_price) * 100 AS HUGEINT)))) AS DECIMAL(24,0)) * 0.01 AS DECIMAL(20,2)) END AS price_gap_pct,
  min_price_new, sellers_free_shipping, prev_min_price,
  CASE WHEN (prev_min_price) IS NULL OR (prev_min_price) = 0 OR (min_price) IS NULL THEN NULL ELSE CAST(CAST(sign((10000 * (CAST((min_price) * 100 AS HUGEINT) - CAST((prev_min_price) * 100 AS HUGEINT)))) * sign(CAST((prev_min_price) * 100 AS HUGEINT)) * ((2 * abs((10000 * (CAST((min_price) * 100 AS HUGEINT) - CAST((prev_min_price) * 100 AS HUGEINT)))) + abs(CAST((prev_min_price) * 100 AS HUGEINT))) // (2 * abs(CAST((prev_min_price) * 100 AS HUGEINT)))) AS DECIMAL(24,0)) * 0.01 AS DECIMAL(20,2)) END AS min_price_change_pct
FROM p
