-- Money due per month and payment type, each payment split into its monthly parts.
WITH bought AS (
    SELECT order_id, date_trunc('month', min(order_purchase_timestamp)) AS start FROM shop_orders GROUP BY order_id
),
split AS (
    SELECT b.start, p.payment_type, coalesce(p.payment_value, 0) AS paid,
           CASE WHEN b.start IS NULL THEN 1 ELSE greatest(coalesce(p.payment_installments, 1), 1) END AS n
    FROM order_payments p LEFT JOIN bought b ON p.order_id = b.order_id
),
parts AS (
    SELECT start, payment_type, n, paid, CAST(CAST(paid * 100 AS BIGINT) // n AS DECIMAL(20, 2)) / 100 AS part,
           unnest(range(n)) AS later
    FROM split
)
SELECT strftime(start + to_months(CAST(later AS INT)), '%Y-%m') AS due_month, payment_type, count(*) AS parts,
       CAST(sum(CASE WHEN later = 0 THEN paid - CAST(part AS DECIMAL(18, 2)) * (n - 1) ELSE CAST(part AS DECIMAL(18, 2)) END)
            AS DECIMAL(28, 2)) AS amount
FROM parts GROUP BY ALL
