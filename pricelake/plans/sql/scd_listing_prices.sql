-- uses: stg_listing_prices
WITH cal AS (
  SELECT product_id, snapshot_date,
    lag(snapshot_date) OVER (PARTITION BY product_id ORDER BY snapshot_date) AS prev_cal,
    lead(snapshot_date) OVER (PARTITION BY product_id ORDER BY snapshot_date) AS next_cal
  FROM (SELECT DISTINCT product_id, snapshot_date FROM stg_listing_prices) d
), r AS (
  SELECT l.product_id, l.item_id, l.snapshot_date, l.seller_id, l.price, l.original_price, l.free_shipping,
    l.logistic_type, l.listing_type_id, c.prev_cal, c.next_cal,
    lag(l.snapshot_date) OVER w AS prev_date,
    lag(l.price) OVER w AS p1, lag(l.original_price) OVER w AS p2, lag(l.free_shipping) OVER w AS p3,
    lag(l.logistic_type) OVER w AS p4, lag(l.listing_type_id) OVER w AS p5
  FROM stg_listing_prices l JOIN cal c ON c.product_id = l.product_id AND c.snapshot_date = l.snapshot_date
  WINDOW w AS (PARTITION BY l.product_id, l.item_id ORDER BY l.snapshot_date)
), f AS (
  SELECT *, CASE WHEN prev_date IS NULL OR price IS DISTINCT FROM p1 OR original_price IS DISTINCT FROM p2
      OR free_shipping IS DISTINCT FROM p3 OR logistic_type IS DISTINCT FROM p4
      OR listing_type_id IS DISTINCT FROM p5 OR prev_date IS DISTINCT FROM prev_cal THEN 1 ELSE 0 END AS st
  FROM r
), n AS (
  SELECT *, CAST(sum(st) OVER (PARTITION BY product_id, item_id ORDER BY snapshot_date ROWS UNBOUNDED PRECEDING) AS INTEGER) AS version_n
  FROM f
), v AS (
  SELECT *,
    row_number() OVER (PARTITION BY product_id, item_id, version_n ORDER BY snapshot_date) AS rn,
    min(snapshot_date) OVER (PARTITION BY product_id, item_id, version_n) AS valid_from,
    max(snapshot_date) OVER (PARTITION BY product_id, item_id, version_n) AS last_seen_date,
    CAST(count(*) OVER (PARTITION BY product_id, item_id, version_n) AS INTEGER) AS days_observed,
    last_value(next_cal) OVER (PARTITION BY product_id, item_id, version_n ORDER BY snapshot_date
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS valid_to
  FROM n
)
SELECT product_id || '|' || item_id || '|' || CAST(version_n AS VARCHAR) AS listing_version_id,
  product_id, item_id, seller_id, version_n, price, original_price, free_shipping, logistic_type, listing_type_id,
  valid_from, valid_to, valid_to IS NULL AS is_current, last_seen_date, days_observed
FROM v WHERE rn = 1
