-- uses: fct_product_daily
WITH b AS (
  SELECT *, first_value(min_price) OVER (PARTITION BY product_id ORDER BY snapshot_date) AS base FROM fct_product_daily
)
SELECT snapshot_date,
  round(avg(CASE WHEN base IS NULL OR base = 0 OR min_price IS NULL THEN NULL
    ELSE 100.0 * CAST(min_price AS DOUBLE) / CAST(base AS DOUBLE) END), 2) AS price_index,
  count(*) AS products
FROM b GROUP BY snapshot_date
