-- uses: stg_listing_prices
SELECT listing_day_id AS row_id, CAST(price AS VARCHAR) AS value FROM stg_listing_prices WHERE price <= 0
