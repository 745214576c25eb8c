-- uses: stg_listing_prices
WITH latest AS (
  SELECT seller_id, seller_state, seller_city FROM (
    SELECT seller_id, seller_state, seller_city,
      row_number() OVER (PARTITION BY seller_id ORDER BY snapshot_date DESC, fetched_at DESC, product_id DESC, item_id DESC) AS rn
    FROM stg_listing_prices) t WHERE rn = 1
), agg AS (
  SELECT seller_id, bool_or(official_store_id IS NOT NULL) AS is_official_store,
    count(DISTINCT product_id) AS products_offered, min(snapshot_date) AS first_seen_date, max(snapshot_date) AS last_seen_date
  FROM stg_listing_prices GROUP BY seller_id
)
SELECT a.seller_id, l.seller_state, l.seller_city, a.is_official_store, a.products_offered, a.first_seen_date, a.last_seen_date
FROM agg a JOIN latest l ON l.seller_id IS NOT DISTINCT FROM a.seller_id
