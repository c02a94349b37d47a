-- The 50 sellers with the most item rows.
SELECT s.seller_id, s.seller_city, s.seller_state,
       CAST(count(*) AS BIGINT) AS order_items_count
FROM order_items i
JOIN sellers s ON i.seller_id = s.seller_id
GROUP BY 1, 2, 3
ORDER BY order_items_count DESC, s.seller_id ASC
LIMIT 50
