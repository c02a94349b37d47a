-- One row per order row with calendar days from purchase to delivery.
SELECT order_id, customer_id, order_status, order_purchase_timestamp,
       order_delivered_customer_date, order_estimated_delivery_date,
       CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE),
                      CAST(order_delivered_customer_date AS DATE)) AS BIGINT) AS delivery_days
FROM shop_orders
