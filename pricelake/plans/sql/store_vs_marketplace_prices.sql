-- uses: stg_listing_prices
WITH g AS (
  SELECT snapshot_date, product_id,
    count(*) FILTER (WHERE official_store_id IS NOT NULL) AS store_offers,
    min(price) FILTER (WHERE official_store_id IS NOT NULL) AS min_store_price,
    count(*) FILTER (WHERE official_store_id IS NULL) AS other_offers,
    min(price) FILTER (WHERE official_store_id IS NULL) AS min_other_price
  FROM stg_listing_prices GROUP BY snapshot_date, product_id
)
SELECT *, CASE WHEN (min_other_price) IS NULL OR (min_other_price) = 0 OR (min_store_price) IS NULL THEN NULL ELSE CAST(CAST(sign((10000 * (CAST((min_store_price) * 100 AS HUGEINT) - CAST((min_other_price) * 100 AS HUGEINT)))) * sign(CAST((min_other_price) * 100 AS HUGEINT)) * ((2 * abs((10000 * (CAST((min_store_price) * 100 AS HUGEINT) - CAST((min_other_price) * 100 AS HUGEINT)))) + abs(CAST((min_other_price) * 100 AS HUGEINT))) // (2 * abs(CAST((min_other_price) * 100 AS HUGEINT)))) AS DECIMAL(24,0)) * 0.01 AS DECIMAL(20,2)) END AS store_premium_pct FROM g
