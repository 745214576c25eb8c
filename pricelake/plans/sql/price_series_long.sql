-- uses: product_history
SELECT snapshot_date, 'Más barato' AS series, min_price AS price, max_price, sellers FROM product_history
UNION ALL
SELECT snapshot_date, 'Mediana' AS series, median_price AS price, max_price, sellers FROM product_history
