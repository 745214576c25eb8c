-- uses: price_index
SELECT max(snapshot_date) AS latest_date, arg_max(price_index, snapshot_date) AS price_index,
  arg_max(price_index, snapshot_date) - 100.0 AS variation, min(snapshot_date) AS first_date
FROM price_index HAVING count(*) > 0
