-- Rows with a NULL key in each keyed model.
WITH dim_customers AS (SELECT c.customer_id FROM customers c LEFT JOIN geolocation g ON c.customer_zip_code_prefix = g.geolocation_zip_code_prefix)
SELECT 'dim_customers' AS model, 'customer_id' AS column_name,
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_rows FROM dim_customers
UNION ALL
SELECT 'dim_products', 'product_id', CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) FROM products
UNION ALL
SELECT 'dim_sellers', 'seller_id', CAST(count(*) FILTER (WHERE seller_id IS NULL) AS BIGINT) FROM sellers
UNION ALL
SELECT 'fact_orders', 'order_id', CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) FROM shop_orders
