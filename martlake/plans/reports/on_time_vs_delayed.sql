-- Orders delivered by the estimate, after it, and the on-time share of all order rows.
SELECT CAST(count(*) FILTER (WHERE d <= e) AS BIGINT) AS on_time_orders,
       CAST(count(*) FILTER (WHERE d > e) AS BIGINT) AS delayed_orders,
       CAST(round(100.0 * count(*) FILTER (WHERE d <= e) / nullif(count(*), 0), 2) AS DOUBLE)
           AS pct_on_time
FROM (SELECT order_delivered_customer_date AS d, order_estimated_delivery_date AS e FROM shop_orders)
