WITH latest AS (SELECT arg_max(watchlist_fingerprint, (refreshed_at, product_id)) AS fp, max(refreshed_at) AS now FROM tracked_products)
SELECT count(*) AS products, min(refreshed_at) AS oldest_refresh,
  count(*) = 0 OR coalesce(bool_or(watchlist_fingerprint IS DISTINCT FROM latest.fp), false)
    OR coalesce(epoch_us(max(latest.now)) - epoch_us(min(refreshed_at)) > 7 * 86400000000, false) AS due
FROM tracked_products, latest
