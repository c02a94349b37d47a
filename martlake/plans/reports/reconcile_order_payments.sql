-- Orders whose distinct payment rows don't sum to their distinct item rows.
WITH owed AS (
    SELECT order_id, CAST(sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS DECIMAL(28,2)) AS items_total
    FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1
),
paid AS (
    SELECT order_id, CAST(sum(coalesce(payment_value, 0)) AS DECIMAL(28,2)) AS paid_total
    FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1
)
SELECT coalesce(o.order_id, p.order_id) AS order_id, items_total, paid_total,
       CAST(coalesce(paid_total, 0) - coalesce(items_total, 0) AS DECIMAL(28,2)) AS difference
FROM owed o FULL JOIN paid p ON o.order_id = p.order_id
WHERE items_total IS DISTINCT FROM paid_total
