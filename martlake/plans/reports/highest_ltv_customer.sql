-- The person with the largest item value over every customer and geolocation pairing.
SELECT c.customer_unique_id,
       CAST(sum(CAST(coalesce(i.price, 0) + coalesce(i.freight_value, 0) AS DECIMAL(38,9))) AS DECIMAL(38,9)) AS ltv,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS total_orders
FROM order_items i
JOIN shop_orders o ON i.order_id = o.order_id
JOIN customers c ON o.customer_id = c.customer_id
LEFT JOIN geolocation g ON c.customer_zip_code_prefix = g.geolocation_zip_code_prefix
GROUP BY c.customer_unique_id
ORDER BY ltv DESC, c.customer_unique_id ASC NULLS FIRST
LIMIT 1
