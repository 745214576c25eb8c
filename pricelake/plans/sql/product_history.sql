-- uses: fct_product_daily
SELECT snapshot_date, sellers, min_price, median_price, max_price, price_gap_pct, min_price_change_pct
FROM fct_product_daily WHERE product_id = (SELECT product_id FROM fct_product_daily GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 1)
