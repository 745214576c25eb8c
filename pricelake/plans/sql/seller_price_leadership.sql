-- uses: fct_listing_daily, fct_product_daily
WITH marked AS (
  SELECT f.seller_id, f.snapshot_date, f.product_id, bool_or(coalesce(f.price = d.min_price, false)) AS leads
  FROM fct_listing_daily f JOIN fct_product_daily d ON d.snapshot_date = f.snapshot_date AND d.product_id = f.product_id
  WHERE f.seller_id IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT seller_id, count(*) AS product_days, count(*) FILTER (WHERE leads) AS lowest_price_days,
  CAST(count(*) FILTER (WHERE leads) AS DOUBLE) / count(*) AS leadership_share
FROM marked GROUP BY seller_id
