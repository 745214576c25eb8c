-- uses: fct_listing_daily, fct_price_changes
WITH cuts AS (
  SELECT product_id, seller_id, change_date AS d FROM fct_price_changes WHERE change_pct < 0 AND seller_id IS NOT NULL
), present AS (
  SELECT DISTINCT product_id, seller_id, snapshot_date AS d FROM fct_listing_daily WHERE seller_id IS NOT NULL
), exposed AS (
  SELECT p.* FROM present p
  WHERE (SELECT count(*) FROM cuts c WHERE c.product_id = p.product_id AND c.d = p.d AND c.seller_id <> p.seller_id) > 0
)
SELECT e.seller_id, e.product_id, count(*) AS exposed_days,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM cuts c WHERE c.product_id = e.product_id AND c.seller_id = e.seller_id
    AND c.d = e.d + 1)) AS followed_days,
  CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM cuts c WHERE c.product_id = e.product_id AND c.seller_id = e.seller_id
    AND c.d = e.d + 1)) AS DOUBLE) / count(*) AS follow_share
FROM exposed e GROUP BY 1, 2
