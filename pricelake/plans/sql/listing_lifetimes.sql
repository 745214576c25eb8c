-- uses: scd_listing_prices, fct_price_changes
WITH l AS (
  SELECT product_id, item_id, min(valid_from) AS first_seen_date, max(last_seen_date) AS last_seen_date,
    CAST(sum(days_observed) AS BIGINT) AS days_observed, count(*) AS versions, bool_or(is_current) AS is_current
  FROM scd_listing_prices GROUP BY 1, 2
), c AS (
  SELECT product_id, item_id, count(*) AS price_changes, max(change_date) AS last_change_date
  FROM fct_price_changes GROUP BY 1, 2
)
SELECT l.product_id, l.item_id, l.first_seen_date, l.last_seen_date, l.days_observed, l.versions,
  CAST(coalesce(c.price_changes, 0) AS BIGINT) AS price_changes, c.last_change_date, l.is_current
FROM l LEFT JOIN c ON c.product_id = l.product_id AND c.item_id = l.item_id
