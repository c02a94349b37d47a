-- Revenue per payment type: the payment values summed.
SELECT payment_type, CAST(sum(payment_value) AS DECIMAL(28,2)) AS revenue
FROM order_payments
GROUP BY 1
ORDER BY revenue DESC NULLS LAST, payment_type ASC NULLS FIRST
