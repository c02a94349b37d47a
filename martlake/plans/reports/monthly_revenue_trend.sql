-- Item value per purchase month of the order.
SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month,
       CAST(sum(CAST(coalesce(i.price, 0) + coalesce(i.freight_value, 0) AS DECIMAL(38,9))) AS DECIMAL(38,9)) AS total_revenue
FROM order_items i
JOIN shop_orders o ON i.order_id = o.order_id
GROUP BY 1
ORDER BY month ASC NULLS FIRST
