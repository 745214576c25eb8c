-- uses: stg_listing_prices
SELECT listing_day_id AS value, count(*) AS occurrences FROM stg_listing_prices
WHERE listing_day_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
