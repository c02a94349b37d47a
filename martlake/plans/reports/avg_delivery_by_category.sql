-- Mean calendar days from purchase to delivery per category, one value per item pairing.
SELECT coalesce(p.product_category_name, 'unknown') AS product_category_name,
       CAST(avg(date_diff('day', CAST(o.order_purchase_timestamp AS DATE),
                          CAST(o.order_delivered_customer_date AS DATE))) AS DOUBLE)
           AS avg_delivery_days
FROM shop_orders o
JOIN order_items i ON o.order_id = i.order_id
JOIN products p ON i.product_id = p.product_id
GROUP BY 1
ORDER BY avg_delivery_days ASC NULLS FIRST, product_category_name ASC
