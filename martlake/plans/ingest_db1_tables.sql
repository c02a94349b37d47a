-- First load of the order-side database: every source row lands.
SELECT 'shop_orders' AS table_name, CAST(count(*) AS BIGINT) AS snapshot_rows,
       CAST(count(*) AS BIGINT) AS landing_rows FROM shop_orders
UNION ALL SELECT 'order_items', count(*), count(*) FROM order_items
UNION ALL SELECT 'order_reviews', count(*), count(*) FROM order_reviews
UNION ALL SELECT 'products', count(*), count(*) FROM products
UNION ALL SELECT 'product_category_name_translation', count(*), count(*)
    FROM product_category_name_translation
UNION ALL SELECT 'sellers', count(*), count(*) FROM sellers
UNION ALL SELECT 'order_payments', count(*), count(*) FROM order_payments
