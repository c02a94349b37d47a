-- Mean review score per category over item x order x review pairings.
SELECT coalesce(p.product_category_name, 'unknown') AS product_category_name,
       CAST(avg(r.review_score) AS DOUBLE) AS avg_review_score
FROM order_items i
JOIN products p ON i.product_id = p.product_id
JOIN shop_orders o ON i.order_id = o.order_id
JOIN order_reviews r ON r.order_id = o.order_id
GROUP BY 1
ORDER BY avg_review_score DESC NULLS LAST, product_category_name ASC
