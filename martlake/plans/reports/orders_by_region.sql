-- Distinct orders per customer state.
SELECT c.customer_state,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS total_orders
FROM shop_orders o
JOIN customers c ON o.customer_id = c.customer_id
GROUP BY 1
ORDER BY total_orders DESC, c.customer_state ASC NULLS FIRST
