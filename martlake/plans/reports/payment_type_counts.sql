-- Payments per type and their share of all payments.
SELECT payment_type,
       CAST(count(*) AS BIGINT) AS payments,
       CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER () AS DOUBLE) AS share
FROM order_payments
GROUP BY 1
ORDER BY payments DESC, payment_type ASC NULLS FIRST
