-- uses: stg_listing_prices, scd_listing_prices
SELECT p.product_id, p.item_id, p.snapshot_date AS probe_date, s.version_n, s.price, s.valid_from, s.valid_to
FROM stg_listing_prices p
LEFT JOIN scd_listing_prices s ON s.product_id = p.product_id AND s.item_id = p.item_id
  AND s.valid_from <= p.snapshot_date AND (s.valid_to IS NULL OR p.snapshot_date < s.valid_to)
