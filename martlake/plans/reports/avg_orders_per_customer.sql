-- Mean of the distinct order ids per customer id.
SELECT CAST(avg(n) AS DOUBLE) AS avg_orders_per_customer
FROM (SELECT customer_id, count(DISTINCT order_id) AS n FROM shop_orders GROUP BY customer_id)
