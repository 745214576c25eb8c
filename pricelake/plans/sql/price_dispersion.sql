-- uses: stg_listing_prices
WITH g AS (
  SELECT snapshot_date, product_id, count(price) AS offers,
    list_sort(list(price) FILTER (WHERE price IS NOT NULL)) AS arr,
    stddev_pop(CAST(price AS DOUBLE)) AS sd, avg(CAST(price AS DOUBLE)) AS mean
  FROM stg_listing_prices GROUP BY snapshot_date, product_id
), q AS (
  SELECT snapshot_date, product_id, offers, CASE WHEN len(arr) = 0 THEN NULL ELSE CAST(CAST((4 * CAST((arr[(((len(arr) - 1) * 1) // 4) + 1]) * 100 AS HUGEINT) + (((len(arr) - 1) * 1) % 4) * (CAST((coalesce(arr[(((len(arr) - 1) * 1) // 4) + 2], arr[(((len(arr) - 1) * 1) // 4) + 1])) * 100 AS HUGEINT) - CAST((arr[(((len(arr) - 1) * 1) // 4) + 1]) * 100 AS HUGEINT)) + 2) // 4 AS DECIMAL(24,0)) * 0.01 AS DECIMAL(14,2)) END AS q1_price, CASE WHEN len(arr) = 0 THEN NULL ELSE CAST(CAST((4 * CAST((arr[(((len(arr) - 1) * 3) // 4) + 1]) * 100 AS HUGEINT) + (((len(arr) - 1) * 3) % 4) * (CAST((coalesce(arr[(((len(arr) - 1) * 3) // 4) + 2], arr[(((len(arr) - 1) * 3) // 4) + 1])) * 100 AS HUGEINT) - CAST((arr[(((len(arr) - 1) * 3) // 4) + 1]) * 100 AS HUGEINT)) + 2) // 4 AS DECIMAL(24,0)) * 0.01 AS DECIMAL(14,2)) END AS q3_price, sd, mean FROM g
)
SELECT snapshot_date, product_id, offers, q1_price, q3_price, CAST(q3_price - q1_price AS DECIMAL(14,2)) AS spread,
  CASE WHEN mean IS NULL OR mean = 0 THEN NULL ELSE round(sd / mean, 4) END AS variation
FROM q
