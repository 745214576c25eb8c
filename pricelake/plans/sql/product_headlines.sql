-- uses: fct_product_daily
SELECT product_id, snapshot_date, min_price, min_price_change_pct, median_price, sellers, price_gap_pct, max_price
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY snapshot_date DESC) AS rn FROM fct_product_daily) t
WHERE rn = 1
