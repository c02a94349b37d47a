-- Item value per product category; items without a product row drop out.
SELECT coalesce(p.product_category_name, 'unknown') AS product_category_name,
       CAST(sum(CAST(coalesce(i.price, 0) + coalesce(i.freight_value, 0) AS DECIMAL(38,9))) AS DECIMAL(38,9)) AS revenue
FROM order_items i
JOIN products p ON i.product_id = p.product_id
GROUP BY 1
ORDER BY revenue DESC, product_category_name ASC
