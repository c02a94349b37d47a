-- Pairs of products in a common order, by joining every order's products with themselves.
WITH baskets AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL),
counts AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY 1),
pairs AS (
    SELECT a.product_id AS product_id_a, b.product_id AS product_id_b, count(*) AS orders_together
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY 1, 2
)
SELECT product_id_a, product_id_b, orders_together,
       orders_together / a.n AS confidence_a_b, orders_together / b.n AS confidence_b_a,
       orders_together * (SELECT count(DISTINCT order_id) FROM baskets) / (a.n * b.n) AS lift
FROM pairs JOIN counts a ON a.product_id = product_id_a JOIN counts b ON b.product_id = product_id_b
