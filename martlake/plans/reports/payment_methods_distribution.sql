-- Sum of payment value per payment type.
SELECT payment_type, CAST(sum(payment_value) AS DECIMAL(28,2)) AS total_value
FROM order_payments
GROUP BY 1
ORDER BY total_value DESC NULLS LAST, payment_type ASC NULLS FIRST
