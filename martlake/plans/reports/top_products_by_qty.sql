-- The 100 products with the most item rows.
SELECT i.product_id,
       coalesce(p.product_category_name, 'unknown') AS product_category_name,
       CAST(count(*) AS BIGINT) AS total_items
FROM order_items i
JOIN products p ON i.product_id = p.product_id
GROUP BY 1, 2
ORDER BY total_items DESC, i.product_id ASC
LIMIT 100
