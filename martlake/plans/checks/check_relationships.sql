-- Non-NULL child values with no parent row, per declared relationship.
SELECT 'fact_orders.customer_id' AS relationship, customer_id AS key_value,
       CAST(count(*) AS BIGINT) AS child_rows
FROM shop_orders
WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id
UNION ALL
SELECT 'fact_order_items.order_id', order_id, CAST(count(*) AS BIGINT)
FROM order_items
WHERE order_id IS NOT NULL
  AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
GROUP BY order_id
UNION ALL
SELECT 'fact_payments.order_id', order_id, CAST(count(*) AS BIGINT)
FROM order_payments
WHERE order_id IS NOT NULL
  AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
GROUP BY order_id
