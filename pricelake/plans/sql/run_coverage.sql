WITH l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, product_id ORDER BY fetched_at DESC, id DESC) AS rn
    FROM api_responses WHERE endpoint = '/products/{id}/items') t WHERE rn = 1
)
SELECT run_id, count(DISTINCT product_id) AS products,
  count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS products_with_sellers,
  count(*) FILTER (WHERE NOT (status BETWEEN 200 AND 299)) AS products_without_sellers,
  CAST(sum(CASE WHEN status BETWEEN 200 AND 299 AND json_valid(payload) AND json_type(payload, '$.results') = 'ARRAY'
    THEN json_array_length(payload, '$.results') ELSE 0 END) AS BIGINT) AS listings
FROM l GROUP BY run_id
