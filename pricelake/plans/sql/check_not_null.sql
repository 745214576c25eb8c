-- uses: stg_listing_prices
SELECT listing_day_id AS row_id, CAST(NULL AS VARCHAR) AS value FROM stg_listing_prices WHERE price IS NULL
