-- Total order value per customer id with the distinct orders it comes from.
SELECT o.customer_id,
       CAST(sum(CAST(coalesce(i.price, 0) + coalesce(i.freight_value, 0) AS DECIMAL(38,9))) AS DECIMAL(38,9)) AS total_spend,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS order_count
FROM order_items i
JOIN shop_orders o ON i.order_id = o.order_id
GROUP BY o.customer_id
ORDER BY total_spend DESC, o.customer_id ASC NULLS FIRST
