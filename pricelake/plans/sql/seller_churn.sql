-- uses: stg_listing_prices
WITH p AS (
  SELECT DISTINCT product_id, CAST(date_trunc('week', snapshot_date) AS DATE) AS week, seller_id
  FROM stg_listing_prices WHERE seller_id IS NOT NULL
), w AS (
  SELECT DISTINCT product_id, CAST(date_trunc('week', snapshot_date) AS DATE) AS week FROM stg_listing_prices
)
SELECT w.product_id, w.week,
  (SELECT count(*) FROM p WHERE p.product_id = w.product_id AND p.week = w.week) AS sellers,
  (SELECT count(*) FROM p WHERE p.product_id = w.product_id AND p.week = w.week
     AND p.seller_id NOT IN (SELECT q.seller_id FROM p q WHERE q.product_id = w.product_id AND q.week = w.week - 7)) AS appeared,
  (SELECT count(*) FROM p WHERE p.product_id = w.product_id AND p.week = w.week - 7
     AND p.seller_id NOT IN (SELECT q.seller_id FROM p q WHERE q.product_id = w.product_id AND q.week = w.week)) AS "left"
FROM w
