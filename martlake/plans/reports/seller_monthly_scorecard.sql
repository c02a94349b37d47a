-- Sales, cancellations, late dispatch and ratings per seller and purchase month.
WITH pairs AS (
    SELECT i.seller_id, strftime(o.order_purchase_timestamp, '%Y-%m') AS month, i.order_id, o.order_status,
           coalesce(i.price, 0) + coalesce(i.freight_value, 0) AS amount,
           o.order_delivered_carrier_date > i.shipping_limit_date AS late
    FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
    WHERE i.seller_id IS NOT NULL
),
sales AS (
    SELECT seller_id, month, count(DISTINCT order_id) AS orders, sum(amount) AS revenue,
           avg(CASE WHEN order_status = 'canceled' THEN 1.0 ELSE 0.0 END) AS canceled_share,
           avg(CAST(late AS INT)) AS late_dispatch_share
    FROM pairs GROUP BY seller_id, month
),
ratings AS (
    SELECT p.seller_id, p.month, avg(r.review_score) AS avg_review_score
    FROM (SELECT DISTINCT seller_id, month, order_id FROM pairs) p JOIN order_reviews r ON p.order_id = r.order_id
    GROUP BY p.seller_id, p.month
)
SELECT s.seller_id, s.month, s.orders, CAST(s.revenue AS DECIMAL(38, 9)) AS revenue,
       CASE WHEN s.month IS NOT NULL THEN CAST(s.revenue - coalesce(b.revenue, 0) AS DECIMAL(38, 9)) END AS revenue_change,
       s.canceled_share, s.late_dispatch_share, r.avg_review_score
FROM sales s
LEFT JOIN sales b ON b.seller_id = s.seller_id
    AND b.month = strftime(strptime(s.month || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH, '%Y-%m')
LEFT JOIN ratings r ON r.seller_id = s.seller_id AND r.month IS NOT DISTINCT FROM s.month
