-- uses: scd_listing_prices
WITH p AS (
  SELECT *, lag(price) OVER (PARTITION BY product_id, item_id ORDER BY version_n) AS previous_price,
    lag(version_n) OVER (PARTITION BY product_id, item_id ORDER BY version_n) AS prev_n
  FROM scd_listing_prices
)
SELECT product_id || '|' || item_id || '|' || CAST(version_n AS VARCHAR) AS price_change_id, valid_from AS change_date,
  product_id, item_id, seller_id, previous_price, price AS new_price,
  CAST(price - previous_price AS DECIMAL(14,2)) AS change_amount, CASE WHEN (previous_price) IS NULL OR (previous_price) = 0 OR (price) IS NULL THEN NULL ELSE CAST(CAST(sign((10000 * (CAST((price) * 100 AS HUGEINT) - CAST((previous_price) * 100 AS HUGEINT)))) * sign(CAST((previous_price) * 100 AS HUGEINT)) * ((2 * abs((10000 * (CAST((price) * 100 AS HUGEINT) - CAST((previous_price) * 100 AS HUGEINT)))) + abs(CAST((previous_price) * 100 AS HUGEINT))) // (2 * abs(CAST((previous_price) * 100 AS HUGEINT)))) AS DECIMAL(24,0)) * 0.01 AS DECIMAL(20,2)) END AS change_pct
FROM p
WHERE version_n > 1 AND prev_n = version_n - 1 AND price IS NOT NULL AND previous_price IS NOT NULL AND price <> previous_price
