-- uses: stg_listing_prices
SELECT listing_day_id, snapshot_date, product_id, item_id, seller_id, price, original_price,
  CASE WHEN original_price > price THEN
    CAST(CAST((20000 * (CAST((original_price) * 100 AS HUGEINT) - CAST((price) * 100 AS HUGEINT)) + CAST((original_price) * 100 AS HUGEINT)) // (2 * CAST((original_price) * 100 AS HUGEINT)) AS DECIMAL(24,0)) * 0.01 AS DECIMAL(20,2))
  END AS discount_pct,
  currency_id, condition, listing_type_id, free_shipping, logistic_type,
  CASE WHEN logistic_type IS NULL THEN NULL ELSE logistic_type = 'fulfillment' END AS is_full
FROM stg_listing_prices
