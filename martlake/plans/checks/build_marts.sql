-- The eleven column checks of a build from the tables as landed.
WITH dim_customers AS (SELECT c.customer_id FROM customers c LEFT JOIN geolocation g ON c.customer_zip_code_prefix = g.geolocation_zip_code_prefix),
nn AS (
    SELECT 'dim_customers' AS model, 'customer_id' AS column_name,
           count(*) FILTER (WHERE customer_id IS NULL) AS failures FROM dim_customers
    UNION ALL SELECT 'dim_products', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM products
    UNION ALL SELECT 'dim_sellers', 'seller_id', count(*) FILTER (WHERE seller_id IS NULL) FROM sellers
    UNION ALL SELECT 'fact_orders', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM shop_orders
),
uq AS (
    SELECT 'dim_customers' AS model, 'customer_id' AS column_name, count(*) AS failures
    FROM (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL
          GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'dim_products', 'product_id', count(*)
    FROM (SELECT product_id FROM products WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'dim_sellers', 'seller_id', count(*)
    FROM (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'fact_orders', 'order_id', count(*)
    FROM (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
),
rel AS (
    SELECT 'fact_orders' AS model, 'customer_id' AS column_name, count(*) AS failures
    FROM shop_orders WHERE customer_id IS NOT NULL
      AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
    UNION ALL SELECT 'fact_order_items', 'order_id', count(*)
    FROM order_items WHERE order_id IS NOT NULL
      AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
    UNION ALL SELECT 'fact_payments', 'order_id', count(*)
    FROM order_payments WHERE order_id IS NOT NULL
      AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
)
SELECT model, column_name, 'not_null' AS check_name, CAST(failures AS BIGINT) AS failures FROM nn
UNION ALL SELECT model, column_name, 'unique', CAST(failures AS BIGINT) FROM uq
UNION ALL SELECT model, column_name, 'relationships', CAST(failures AS BIGINT) FROM rel
