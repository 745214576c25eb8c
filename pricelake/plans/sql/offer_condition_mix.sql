-- uses: stg_listing_prices
WITH g AS (
  SELECT snapshot_date, product_id, count(*) AS listings, count(*) FILTER (WHERE condition = 'new') AS new_listings, min(price) FILTER (WHERE condition = 'new') AS min_new_price, count(*) FILTER (WHERE condition = 'used') AS used_listings, min(price) FILTER (WHERE condition = 'used') AS min_used_price, count(*) FILTER (WHERE condition = 'refurbished') AS refurbished_listings, min(price) FILTER (WHERE condition = 'refurbished') AS min_refurbished_price
  FROM stg_listing_prices GROUP BY snapshot_date, product_id
)
SELECT *, CASE WHEN (min_new_price) IS NULL OR (min_new_price) = 0 OR (min_used_price) IS NULL THEN NULL ELSE CAST(CAST(sign((10000 * (CAST((min_used_price) * 100 AS HUGEINT) - CAST((min_new_price) * 100 AS HUGEINT)))) * sign(CAST((min_new_price) * 100 AS HUGEINT)) * ((2 * abs((10000 * (CAST((min_used_price) * 100 AS HUGEINT) - CAST((min_new_price) * 100 AS HUGEINT)))) + abs(CAST((min_new_price) * 100 AS HUGEINT))) // (2 * abs(CAST((min_new_price) * 100 AS HUGEINT)))) AS DECIMAL(24,0)) * 0.01 AS DECIMAL(20,2)) END AS used_vs_new_pct FROM g
