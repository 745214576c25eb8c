-- uses: scd_listing_prices
SELECT product_id, item_id, count(*) AS current_versions FROM scd_listing_prices WHERE is_current
GROUP BY 1, 2 HAVING count(*) > 1
