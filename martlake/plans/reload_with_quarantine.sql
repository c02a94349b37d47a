-- Rows of each extract that repeat exactly, that no key tells apart, and that land.
SELECT 'shop_orders' AS table_name, CAST(sum(copies) AS BIGINT) AS source_rows, CAST(sum(copies) AS BIGINT) - count(*) AS repeats_dropped,
       count(*) FILTER (order_id IS NULL OR same_key > 1) AS quarantined_rows,
       count(*) FILTER (NOT (order_id IS NULL OR same_key > 1)) AS landing_rows
FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS same_key
      FROM (SELECT *, count(*) AS copies FROM shop_orders GROUP BY ALL))
UNION ALL
SELECT 'order_items' AS table_name, CAST(sum(copies) AS BIGINT) AS source_rows, CAST(sum(copies) AS BIGINT) - count(*) AS repeats_dropped,
       count(*) FILTER (order_id IS NULL OR order_item_id IS NULL OR same_key > 1) AS quarantined_rows,
       count(*) FILTER (NOT (order_id IS NULL OR order_item_id IS NULL OR same_key > 1)) AS landing_rows
FROM (SELECT *, count(*) OVER (PARTITION BY order_id, order_item_id) AS same_key
      FROM (SELECT *, count(*) AS copies FROM order_items GROUP BY ALL))
UNION ALL
SELECT 'order_reviews' AS table_name, CAST(sum(copies) AS BIGINT) AS source_rows, CAST(sum(copies) AS BIGINT) - count(*) AS repeats_dropped,
       count(*) FILTER (review_id IS NULL OR same_key > 1) AS quarantined_rows,
       count(*) FILTER (NOT (review_id IS NULL OR same_key > 1)) AS landing_rows
FROM (SELECT *, count(*) OVER (PARTITION BY review_id) AS same_key
      FROM (SELECT *, count(*) AS copies FROM order_reviews GROUP BY ALL))
UNION ALL
SELECT 'products' AS table_name, CAST(sum(copies) AS BIGINT) AS source_rows, CAST(sum(copies) AS BIGINT) - count(*) AS repeats_dropped,
       count(*) FILTER (product_id IS NULL OR same_key > 1) AS quarantined_rows,
       count(*) FILTER (NOT (product_id IS NULL OR same_key > 1)) AS landing_rows
FROM (SELECT *, count(*) OVER (PARTITION BY product_id) AS same_key
      FROM (SELECT *, count(*) AS copies FROM products GROUP BY ALL))
UNION ALL
SELECT 'product_category_name_translation' AS table_name, CAST(sum(copies) AS BIGINT) AS source_rows, CAST(sum(copies) AS BIGINT) - count(*) AS repeats_dropped,
       count(*) FILTER (product_category_name IS NULL OR same_key > 1) AS quarantined_rows,
       count(*) FILTER (NOT (product_category_name IS NULL OR same_key > 1)) AS landing_rows
FROM (SELECT *, count(*) OVER (PARTITION BY product_category_name) AS same_key
      FROM (SELECT *, count(*) AS copies FROM product_category_name_translation GROUP BY ALL))
UNION ALL
SELECT 'sellers' AS table_name, CAST(sum(copies) AS BIGINT) AS source_rows, CAST(sum(copies) AS BIGINT) - count(*) AS repeats_dropped,
       count(*) FILTER (seller_id IS NULL OR same_key > 1) AS quarantined_rows,
       count(*) FILTER (NOT (seller_id IS NULL OR same_key > 1)) AS landing_rows
FROM (SELECT *, count(*) OVER (PARTITION BY seller_id) AS same_key
      FROM (SELECT *, count(*) AS copies FROM sellers GROUP BY ALL))
UNION ALL
SELECT 'order_payments' AS table_name, CAST(sum(copies) AS BIGINT) AS source_rows, CAST(sum(copies) AS BIGINT) - count(*) AS repeats_dropped,
       count(*) FILTER (order_id IS NULL OR payment_sequential IS NULL OR same_key > 1) AS quarantined_rows,
       count(*) FILTER (NOT (order_id IS NULL OR payment_sequential IS NULL OR same_key > 1)) AS landing_rows
FROM (SELECT *, count(*) OVER (PARTITION BY order_id, payment_sequential) AS same_key
      FROM (SELECT *, count(*) AS copies FROM order_payments GROUP BY ALL))
