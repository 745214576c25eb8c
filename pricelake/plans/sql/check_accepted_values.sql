-- uses: stg_listing_prices
SELECT listing_day_id AS row_id, currency_id AS value FROM stg_listing_prices
WHERE currency_id IS NOT NULL AND currency_id NOT IN ('ARS', 'USD')
