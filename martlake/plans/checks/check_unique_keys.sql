-- Key values held by two or more rows of each keyed model.
WITH dim_customers AS (SELECT c.customer_id FROM customers c LEFT JOIN geolocation g ON c.customer_zip_code_prefix = g.geolocation_zip_code_prefix)
SELECT 'dim_customers' AS model, 'customer_id' AS column_name, customer_id AS key_value,
       CAST(count(*) AS BIGINT) AS occurrences
FROM dim_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_products', 'product_id', product_id, CAST(count(*) AS BIGINT)
FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_sellers', 'seller_id', seller_id, CAST(count(*) AS BIGINT)
FROM sellers WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING count(*) > 1
UNION ALL
SELECT 'fact_orders', 'order_id', order_id, CAST(count(*) AS BIGINT)
FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
