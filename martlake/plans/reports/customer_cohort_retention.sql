-- People by the month of their first purchase and the months since, with their spending there.
WITH rows AS (
    SELECT o.order_id, c.customer_unique_id AS person, date_trunc('month', o.order_purchase_timestamp) AS month
    FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
    WHERE o.order_purchase_timestamp IS NOT NULL
),
firsts AS (SELECT person, min(month) AS first FROM rows GROUP BY 1),
sizes AS (SELECT first, count(*) AS n FROM firsts GROUP BY 1)
SELECT strftime(f.first, '%Y-%m') AS cohort_month, date_diff('month', f.first, r.month) AS months_since,
       count(DISTINCT r.person) AS customers, any_value(s.n) AS cohort_size,
       count(DISTINCT r.person) / any_value(s.n) AS retention,
       CAST(coalesce(sum(coalesce(i.price, 0) + coalesce(i.freight_value, 0)), 0) AS DECIMAL(38,9)) AS revenue
FROM rows r JOIN firsts f ON r.person = f.person JOIN sizes s ON s.first = f.first
LEFT JOIN order_items i ON i.order_id = r.order_id
GROUP BY 1, 2
