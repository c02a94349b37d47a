-- Total order value per customer id: every item row paired with every order row of its order.
SELECT o.customer_id,
       CAST(sum(CAST(coalesce(i.price, 0) + coalesce(i.freight_value, 0) AS DECIMAL(38,9))) AS DECIMAL(38,9)) AS total_spend
FROM order_items i
JOIN shop_orders o ON i.order_id = o.order_id
GROUP BY o.customer_id
ORDER BY total_spend DESC, o.customer_id ASC NULLS FIRST
